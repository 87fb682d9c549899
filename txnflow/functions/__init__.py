"""Column-level building blocks: XML codec, relational conversions, conformance rules."""

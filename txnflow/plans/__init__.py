"""Ready-to-run jobs.  Each takes a session and the folder holding the input tables."""

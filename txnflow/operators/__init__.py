"""Table-level operators built from DataFrame joins, aggregates and windows."""

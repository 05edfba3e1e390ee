"""Reports built from joins, aggregations, window functions, rankings and set operations."""

"""Jobs that load, validate and maintain tables. All are safe to rerun, even after a failure."""

"""Row-level functions: column expressions and two small Python helpers for UDFs."""

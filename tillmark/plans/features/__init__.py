"""Jobs that filter rows and derive columns using built-in expressions or user-defined functions."""

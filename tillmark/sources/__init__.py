"""Table I/O: explicit schemas, file formats, storage layouts and atomic publishing."""

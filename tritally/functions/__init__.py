"""Column expressions: hashing, parsing, arithmetic and calendar helpers."""

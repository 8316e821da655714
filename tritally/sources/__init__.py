"""I/O for input tables, text files, streams, scratch storage and persisted state."""

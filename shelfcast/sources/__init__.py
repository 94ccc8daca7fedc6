"""Table schemas, readers, validation and sinks."""

"""Table readers, writers and schema validation."""

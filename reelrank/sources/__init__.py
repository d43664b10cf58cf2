"""Table schemas, readers, cleaning with quarantine, and writers."""

"""Input table schemas, readers, and the shared workspace for intermediate results."""

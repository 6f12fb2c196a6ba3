"""I/O helpers for reading landed files, publishing tables and persisting intermediate results."""

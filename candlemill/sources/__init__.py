"""Data sources and storage: data directories, vendor files, databases and the store."""

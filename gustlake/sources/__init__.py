"""I/O for bronze feeds, persisted tables and shared scratch space."""

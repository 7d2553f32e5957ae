"""Input table readers and storage for intermediate tables."""

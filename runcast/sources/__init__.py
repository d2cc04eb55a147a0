"""Input table readers, and storage for intermediate and persistent tables."""

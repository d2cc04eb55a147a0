"""Feature encoding, training and scoring for runtime models."""

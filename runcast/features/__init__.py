"""Feature engineering: transform the raw run log into one feature row per job."""

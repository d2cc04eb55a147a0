"""Reports on input data, features and cluster usage."""

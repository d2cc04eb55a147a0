"""Learn which command-line keywords identify a tool, and tag jobs with them."""

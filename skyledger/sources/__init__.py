"""Storage I/O and access to the weather API."""

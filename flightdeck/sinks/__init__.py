"""Writers: dated header CSV staging folders and the raw JSON archive."""

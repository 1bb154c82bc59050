"""Jobs: each one reads a data folder's raw tables and returns the result DataFrame."""

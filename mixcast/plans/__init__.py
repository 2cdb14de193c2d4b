"""Jobs: each reads the tables of a directory and returns its result DataFrame."""

"""Jobs: each reads the stored tables from a data folder and runs one monitoring query."""

"""Jobs: read tables from a data folder, compose operators, write results."""

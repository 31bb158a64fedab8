"""Jobs that read a folder of tables, run operators and store results."""

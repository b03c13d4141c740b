"""Jobs: whole runs built from the operators, over a folder of Parquet tables or log files."""

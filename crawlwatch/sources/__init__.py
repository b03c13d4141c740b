"""Sources and sinks: access-log files, lookup tables and delimited reports."""

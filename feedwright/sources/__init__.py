"""Sources and sinks: stored tables, pipe-delimited feed files, JDBC."""

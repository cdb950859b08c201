"""Sources and sinks: typed scans, CSV exchange, saved tables and SQL views."""

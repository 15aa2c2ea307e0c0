"""Sources and sinks: typed table scans, loads, relational database import and export."""

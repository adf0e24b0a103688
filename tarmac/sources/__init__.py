"""Sources and sinks: table scans, the feed's landed pages, and table writers."""

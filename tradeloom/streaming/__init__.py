"""Topics, exactly-once sinks and streaming queries for the trade stream."""

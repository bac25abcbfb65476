"""Sources and sinks: file-based and broker topics, stored tables and value formats."""

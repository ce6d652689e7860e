"""Data sources and sinks: tables, folders of raw files and output stores."""

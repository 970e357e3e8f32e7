"""Data sources and sinks: input tables, text files and output stores."""

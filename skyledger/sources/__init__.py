"""Data sources and sinks: tables, topics, report folders and landed files."""

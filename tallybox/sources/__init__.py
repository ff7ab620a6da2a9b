"""Data sources and sinks: tables, file folders and file formats."""

"""Data sources and sinks: tables, directories, file formats and databases."""

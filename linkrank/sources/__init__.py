"""Readers of tables, text files and saved states, and text sinks."""

"""Readers for tables, message feeds and exported text files, and result sinks."""

"""Readers: typed tables and line-oriented text formats."""

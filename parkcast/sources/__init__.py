"""Readers and writers: the project tables, headed CSV, raw export lines."""

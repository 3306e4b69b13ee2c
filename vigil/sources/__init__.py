"""Readers: stored tables, raw log files and objects, saved scanner reports."""

"""Runnable jobs over a folder of tables, and command-line entry points."""

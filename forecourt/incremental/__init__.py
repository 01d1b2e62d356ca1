"""Incremental jobs that avoid a full refresh: imports, merges, appends and exports."""

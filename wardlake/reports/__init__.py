"""Operational reports on the stored events. Only ``exports`` writes files."""

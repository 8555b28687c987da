"""Structured Streaming jobs over the landing zone.

Records can arrive days late and must still be processed, so watermarks cannot bound the state.
Instead, jobs keep their state in time-partitioned tables, and each micro-batch reads only the
partitions it needs. Results are independent of batch sizes and restarts.
"""

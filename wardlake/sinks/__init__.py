"""Output sinks: store tables, text reports and per-batch folders."""

"""Security-alert triage, reporting and attacker analytics on Apache Spark."""

__version__ = "0.1.0"

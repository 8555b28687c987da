"""Classification of incoming records and deduplicated storage of events."""

"""DataFrame transformations for analyzing stored events and feeds."""

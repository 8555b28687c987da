"""Readers for feeds, raw responses, manually maintained lists and saved lookups."""

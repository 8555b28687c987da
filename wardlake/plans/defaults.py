"""Default timestamps for job parameters. Jobs never read the system clock."""

from datetime import UTC, datetime, timedelta

STORE_END = datetime(2024, 1, 31, tzinfo=UTC)
FEED_END = datetime(2024, 2, 3, tzinfo=UTC)

LAST_STORE_DAY = STORE_END - timedelta(days=1)
LAST_STORE_WEEK = STORE_END - timedelta(weeks=1)
LAST_FEED_DAY = FEED_END - timedelta(days=1)

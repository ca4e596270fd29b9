"""Default parameters of the named jobs."""

from datetime import datetime, timezone

# As-of timestamp for exchange rate lookups. It is a parameter rather than the current time,
# so that reruns produce the same amounts.
RATE_INSTANT = datetime(2025, 3, 31, 12, tzinfo=timezone.utc)
AUDIT_INSTANT = datetime(2025, 3, 15, 12, tzinfo=timezone.utc)

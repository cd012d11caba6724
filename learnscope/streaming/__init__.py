"""Structured Streaming jobs over the three logs: live signals, daily actives, landing and upserts."""

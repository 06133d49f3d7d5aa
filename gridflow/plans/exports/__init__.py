"""Published exports: readings enriched with location and weather, hourly snapshots and the calendar dimension."""

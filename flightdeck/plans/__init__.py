"""Jobs over stored tables: the warehouse, the daily run, reloads and backfills."""

"""Jobs that write to the linked handovers table: import, catch-up, backfill and relink."""

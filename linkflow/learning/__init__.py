"""Models fitted to the linked data: link scores, match weights, long waits and demand."""

"""I/O for the drop folder, attendance feed, stored tables and run log."""

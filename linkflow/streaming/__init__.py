"""Structured Streaming jobs that update tables incrementally as files and feed rows arrive.

Extracts can arrive weeks late and attendances can be amended at any time, so these jobs use no
watermark and never drop late data. Each job resumes from its checkpoint on restart, and replaying
a micro-batch is idempotent.
"""

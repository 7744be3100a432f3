"""Import ambulance handover extracts and link them to emergency attendances using Spark."""

__version__ = "0.1.0"

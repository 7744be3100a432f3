"""Parsing, key generation and profiling for ambulance arrivals and emergency attendances."""

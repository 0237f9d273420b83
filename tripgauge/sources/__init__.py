"""Readers and writers for source tables, CSV deliveries, JSON requests and incrementally written tables."""

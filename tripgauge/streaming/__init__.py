"""Streaming jobs.

They take the same arguments as the batch jobs, return their output table once all available input is processed, and
resume from their checkpoint when restarted with the same output directory.
"""

"""Structured Streaming jobs for incoming bars and signals."""

"""Readers and writers for bar data lakes, landing files, signal and trade stores, and job outputs."""

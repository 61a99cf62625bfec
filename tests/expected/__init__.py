"""Naive reference implementations of the queries, computed row by row and one symbol at a time.

This package shares no code with the library. A function named after a query returns that query's expected rows.
"""

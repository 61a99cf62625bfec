"""Runnable jobs: each reads from input paths and writes its results to an output directory."""

"""Row-level column expressions shared by the whole library."""

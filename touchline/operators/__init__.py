"""Reusable DataFrame operators: windows, top-k, as-of join, profiles, metrics."""

"""Reusable DataFrame operators: profiles, grouped reports, sets, splits, search, row functions."""

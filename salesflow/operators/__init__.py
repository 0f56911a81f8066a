"""Reusable DataFrame operators: rule tagging, skew-aware joins, sliced windows, ranks."""

"""Reusable DataFrame operators: skew-aware joins and bag differences."""

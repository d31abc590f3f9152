"""Reusable DataFrame operators: histories, as-of joins, ranking and statistics."""

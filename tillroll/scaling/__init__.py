"""Skew-resistant joins, window operations and row expansions."""

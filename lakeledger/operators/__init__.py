"""Reusable DataFrame operators: change windows and merges, join helpers, ordered prefix
aggregates and pointer-jumping chain roots."""

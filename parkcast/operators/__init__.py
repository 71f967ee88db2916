"""Reusable DataFrame operators: delivery dedupe, gap-free row index, lookup joins."""

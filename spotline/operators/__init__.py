"""Reusable DataFrame operators: current-row selection, date replacement, ID remapping, lookups."""

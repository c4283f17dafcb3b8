"""Analyses of run logs and staff tables, implemented as DataFrame transformations."""

"""Batch jobs that print reports or keep tables up to date."""

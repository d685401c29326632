"""Whole jobs that chain readers, operators and writers."""

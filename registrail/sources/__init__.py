"""Readers and writers for stages, published tables, run logs and scratch space."""

"""Incremental ELT and question answering for a business register, on PySpark."""

__version__ = "0.1.0"

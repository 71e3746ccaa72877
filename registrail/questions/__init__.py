"""Batch text-to-SQL: answer tables of questions with LLM-generated SQL."""

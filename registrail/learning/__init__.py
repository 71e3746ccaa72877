"""Models trained on the business register and the query log."""

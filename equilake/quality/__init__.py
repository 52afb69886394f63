"""Data quality reports on landed feeds, to catch issues before they reach the tables."""

"""Readers and writers for raw feeds, warehouse tables, text files and databases."""

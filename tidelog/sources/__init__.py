"""Readers: landed change lines, topics, stored tables and databases."""

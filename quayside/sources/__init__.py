"""Readers and writers for input tables, landed files, relational databases and the warehouse."""

"""A layered data warehouse for an online shop, built as PySpark jobs.

Data lands as CSV archives, database extracts and JSON responses. It is validated and staged by load
date, published to deduplicated target and history tables, and aggregated into marts.
"""

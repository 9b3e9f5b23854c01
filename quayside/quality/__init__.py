"""Data quality checks and statistics for source and warehouse tables."""

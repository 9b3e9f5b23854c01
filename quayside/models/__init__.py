"""Models trained on the shop's history. Each uses only data available at its cutoff."""

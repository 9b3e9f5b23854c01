"""Analyst-facing data marts: sales, customers, prices, baskets and seller risk."""

"""Generic DataFrame transformations with no shop-specific logic."""

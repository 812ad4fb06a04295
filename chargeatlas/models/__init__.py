"""Warehouse models, each implemented as a DataFrame transformation."""

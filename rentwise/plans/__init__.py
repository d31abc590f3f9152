"""Warehouse models: bronze, silver, histories, star schema, marts and analyses."""

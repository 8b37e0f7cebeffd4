"""Warehouse table definitions and the jobs that compose operators to load them."""

"""Reusable, domain-agnostic DataFrame transformations and table load operations."""

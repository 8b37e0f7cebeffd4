"""Listening history pipeline: consolidate daily CSV exports and load one table per query pattern."""

"""Listening and travel reports. Each is a function that takes a SparkSession and the raw zone directory."""

"""Readers for raw inputs: JSON, CSV and text files, SAS data sets and SAS label programs."""

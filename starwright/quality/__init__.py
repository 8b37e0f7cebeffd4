"""Data quality checks that return DataFrame reports, and a quality gate that fails the run if any check fails."""

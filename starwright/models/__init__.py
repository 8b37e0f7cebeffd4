"""Models trained on the source data. Each job saves its model and a report under ``output/<module name>``."""

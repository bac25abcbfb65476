"""Batch reports for each topic type: DataFrame transformations that do not publish their output."""

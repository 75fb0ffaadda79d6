"""Whole jobs and the report functions that take ``(spark, folder)``."""

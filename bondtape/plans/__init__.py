"""Whole jobs and their queries: functions of ``(spark, root)`` returning DataFrames."""

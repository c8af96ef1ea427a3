"""Readers and writers: report tables, delivery files, the calendar, stages and CSV panels."""

"""Continuous versions of the loads and the reconciliation, built on Structured Streaming."""

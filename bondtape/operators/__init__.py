"""DataFrame -> DataFrame operators that reconcile, deduplicate, screen and aggregate trades."""

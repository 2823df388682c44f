"""The daily job, its individual steps, backfills and re-runs."""

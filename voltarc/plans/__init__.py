"""End-to-end jobs: staging, archive loads, backfills and reports."""

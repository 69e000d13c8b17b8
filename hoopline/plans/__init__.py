"""End-to-end pipelines over saved pages: staging, backfills, and full and incremental refreshes."""

"""End-to-end warehouse jobs: monthly runs, backfills, replays and corrections."""

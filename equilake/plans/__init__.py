"""Job orchestration: the nightly refresh, backfill planning, publishing and replays."""

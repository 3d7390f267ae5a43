"""Table maintenance: upserts, backfills, compaction and retention."""

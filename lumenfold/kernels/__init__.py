"""Per-file and per-batch helpers that run inside Spark tasks."""

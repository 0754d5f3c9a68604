"""Incremental jobs: Structured Streaming ingestion and daily incremental feature runs.

Landed price lines and fetched feed items are read as file streams and processed with
``foreachBatch`` into insert-if-absent tables, so each run adds only unseen keys, however late
a line lands, and a replayed micro-batch adds nothing. Progress is kept in a checkpoint under
the shared folder, so a restarted query resumes without loss or repeats.
"""

from tidemark.streaming.incremental import incremental_feature_runs, indicator_drift
from tidemark.streaming.ingest import (
    streamed_daily_sentiment,
    streamed_mention_counts,
    streamed_mention_table,
    streamed_price_table,
)

__all__ = [
    "incremental_feature_runs",
    "indicator_drift",
    "streamed_daily_sentiment",
    "streamed_mention_counts",
    "streamed_mention_table",
    "streamed_price_table",
]

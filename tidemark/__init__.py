"""tidemark: Spark jobs for daily market prices, news mentions, sentiment and direction models.

The package is a set of DataFrame-to-DataFrame functions with I/O only at the edges:

* ``sources``   parse landed vendor price lines, RSS items and classifier score runs;
* ``functions`` column expressions (name cleaning, token-sort keys, date parsing, scores);
* ``operators`` reusable relational building blocks (first-wins inserts, surrogate ids,
  per-ticker indicator windows, alias matching, sequences, metrics);
* ``plans``     the end-to-end jobs and the named queries built from them;
* ``streaming`` incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"

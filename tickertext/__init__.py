"""Social-text and market-price analytics on Spark DataFrames.

The package is organised by layer:

* ``sources``   — declared schemas and readers/writers for the raw tables and file formats.
* ``functions`` — ``Column`` helpers (hashtag extraction, tokenizing, strict date parsing, CSV rendering).
* ``operators`` — ``DataFrame -> DataFrame`` building blocks (dedup, ranking, smoothing, thread walks, ...).
* ``plans``     — complete queries and jobs: ``(spark, input_dir) -> DataFrame``.
* ``streaming`` — Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]

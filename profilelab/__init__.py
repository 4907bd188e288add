"""profilelab: table profiling and photo-classification jobs on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``),
readers that turn raw inputs into typed DataFrames (``sources``), column
expressions (``functions``), end-to-end jobs that wire them together
(``plans``) and Structured Streaming versions of the incremental jobs
(``streaming``).
"""

__all__ = ["session"]

"""Q&A forum analytics on Spark.

The package turns the raw question and answer tables of a programming forum
into analysis results: language and link counts, user scores over time,
well-answered questions, active users, data-quality reports, sketches,
graph metrics and streaming versions of the main jobs.

Layout:

* ``functions``  column expressions (parsing owner ids and dates, extracting
  language terms and link hosts)
* ``sources``    reading and writing the tables (Parquet, delimited files,
  JSON documents, bucketed catalog tables)
* ``operators``  DataFrame-to-DataFrame analyses
* ``plans``      jobs that load a table folder and run one analysis, and the
  report refresh entry point
* ``streaming``  Structured Streaming versions of the main analyses
"""

__version__ = "0.1.0"

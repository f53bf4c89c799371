"""classlake: analytics for an SQL teaching database, written on Spark.

The library turns the tables of a course database (learners, sessions, the
server's statement log, saved scripts, grades and their change feed) into
reports, cleaned tables and maintained table versions.  Every job is a
DataFrame plan that Spark distributes; Python only appears where a small
per-value helper is the clearest way to state a rule.

Packages:

* ``sources``   - declared schemas, table loading, versioned storage, CSV, JDBC.
* ``functions`` - reusable column expressions (failure flag, fingerprints, ...).
* ``operators`` - relational building blocks Spark has no single keyword for
                  (quantified comparisons, ties, as-of matches, graph walks,
                  chunked running totals, merges).
* ``plans``     - the named jobs, one function ``(spark, data_dir) -> DataFrame``
                  per report or table change.
* ``streaming`` - Structured Streaming jobs over the statement log and the
                  grade change feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

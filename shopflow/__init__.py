"""shopflow: clickstream analytics for an online shop, written for Apache Spark.

Shop events (product views, cart actions, purchases) arrive as broker
messages or exported CSV files.  The library decodes and cleans them, stores
them as tables, summarises them into user sessions and computes the shop's
dashboard figures, both as batch jobs and as Structured Streaming queries.

Layout:

* ``shopflow.schema``      -- the fixed event, message and summary schemas.
* ``shopflow.functions``   -- column expressions: time parsing, title case,
                              JSON encode/decode, missing-marker tests.
* ``shopflow.sources``     -- readers and writers: tables, CSV exports,
                              message topics and folders, JDBC.
* ``shopflow.operators``   -- DataFrame -> DataFrame transformations: cleaning,
                              decoding, sessions, metrics, sketches, graphs,
                              models.
* ``shopflow.streaming``   -- ingest and live-metric streaming queries.
* ``shopflow.plans``       -- runnable jobs that take a table folder and
                              compose the operators.
"""

__version__ = "0.1.0"

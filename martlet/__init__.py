"""martlet: Spark-native batch jobs for retail customer marts and corpus word statistics.

The library is a set of DataFrame -> DataFrame building blocks plus end-to-end jobs:

* ``martlet.sources``   - typed readers for the raw tables, zip archive extraction, mart stores, CSV sinks
* ``martlet.functions`` - column expressions (dates, currency conversion, id repair, age bands, text normalisation)
* ``martlet.operators`` - reusable relational steps (purchase preparation, one-pass mart metrics,
                          loyalty streaks, tokenisation, seam stitching, distributed running totals)
* ``martlet.plans``     - the jobs users run: monthly / currency / loyalty marts, backfills, histories,
                          reports and word / bigram counts
* ``martlet.streaming`` - Structured Streaming versions of ingestion, monthly spend and word counts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""Hospital revenue-cycle analytics on Apache Spark.

The library turns raw hospital billing inputs (medical-record extracts, claim and
procedure-code file drops, landed web-service responses, a load config and an audit
log) into a bronze/silver/gold lakehouse and reports on charges, payments and
receivables.  Every job is a composition of DataFrame operations, so Catalyst plans
and distributes the work.

Layout:

* ``medledger.sources``   readers and writers (tables, CSV drops, JDBC, work folders)
* ``medledger.functions`` column expressions shared by the jobs (keys, dates, money)
* ``medledger.operators`` reusable DataFrame operators (per-key reduction, type-2
  history, upsert, hierarchy descent, size-checked broadcast)
* ``medledger.plans``     the jobs themselves: ingestion, silver, gold and reports
* ``medledger.streaming`` Structured Streaming variants of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""The jobs: ingestion, silver, gold, history backfills, code sets and reports.

Every module exposes DataFrame-to-DataFrame builders plus functions of
``(spark, source_dir)`` that run one job over a folder of raw tables.  Reference SQL
for checking a job's result (DuckDB dialect, over the raw tables) sits beside the
modules as ``<job name>.sql``.
"""

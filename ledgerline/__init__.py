"""Batch data work for consumer lending, expressed as Spark DataFrame jobs.

Sub-packages:

* ``functions``  – column expressions (identity checks, money, dates, addresses).
* ``operators``  – reusable table operators (upserts, keyed updates, SCD2, surrogate
  keys, similarity joins, graph closure).
* ``sources``    – reading and writing tables and delimited files, job-definition corpora.
* ``plans``      – the business jobs: customers, loans, payments, regulatory reports,
  data quality and job-definition analytics.
* ``streaming``  – continuous versions of the ingest and reconciliation jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

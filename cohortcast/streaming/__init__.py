"""Incremental cohort revenue: Structured Streaming jobs and a daily merge table.

- :mod:`cohortcast.streaming.cohort_revenue` keeps cohort-by-age revenue
  current from a stream of landed revenue files.
- :mod:`cohortcast.streaming.daily_revenue` is a daily revenue
  stream that accepts rows up to a few days late.
- :mod:`cohortcast.streaming.merge_table` adds daily load batches to a
  keyed table, idempotently.
"""

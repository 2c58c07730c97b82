"""Structured Streaming jobs over newly arriving current-system sales lines.

Both jobs read a landing folder of Parquet files as a stream and keep their
progress in a checkpoint folder, so a stopped job restarts where it left off.

- ``run_sales_fact_stream`` merges each micro-batch into the incremental sales
  fact (``plans.incremental``): invoices that receive lines, late ones
  included, are recomputed on all their lines. The merge records the streaming
  batch id, so a batch replayed after a failure is not applied twice.
- ``run_monthly_stream`` keeps litres and units per month as streaming state
  (no watermark: a line for an old month still updates it) and writes the
  complete, month-sized result table atomically after every batch.
"""

__all__ = []

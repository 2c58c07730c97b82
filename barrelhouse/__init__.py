"""barrelhouse: a Spark-native loader and query layer for a beverage sales warehouse.

Raw extracts (sales lines from two systems, price history, discount rules,
product catalogue, staff sheet, customer XML, place master, holiday sheet and
stock snapshots) are typed, priced, discounted and shaped into a star schema of
six dimensions and two facts. Reports, data-quality checks, incremental merges
and streaming jobs run on top of it, all as DataFrame plans.

Packages:

- ``sources``: readers for the raw extracts (Parquet, delimited text, XML,
  sheet exports, JDBC) and sinks that replace tables atomically.
- ``functions``: Column expressions (cleaning, strict and lenient parsing,
  calendar parts, money arithmetic).
- ``operators``: reusable relational operators (as-of join, interval rule
  join, fan-out lookups, surrogate keys).
- ``plans``: the warehouse itself (dimensions, pricing stages, facts, build,
  checks, reports, incremental merges).
- ``llm``: preparation of corpora for language-model training (optional).
- ``streaming``: Structured Streaming jobs that keep the fact and monthly
  consumption current.
- ``jobs``: one function per named job, each taking ``(spark, raw_dir)``.
"""

__version__ = "0.1.0"

"""Keyed, time-windowed analytics for store sales and game battles on Spark.

The library turns delimited broker messages and typed tables into windowed
aggregates (tumbling, sliding and session windows), emits them as trigger
panes (once after a delay, early/on-time/late, every n rows or after a delay)
and lands message feeds through Structured Streaming with checkpoints and a
quarantine for lines that fail validation.

Sub-packages:

* ``functions``  - Column expressions: decoding, parsing, profit, battle points,
  message text.
* ``operators``  - DataFrame operators: windows, sessions, panes, watermarks,
  de-duplication, ranking.
* ``sources``    - readers for tables, message feeds and exported text files,
  and the sinks that write results.
* ``plans``      - the end-to-end jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming``  - the Structured Streaming jobs (relay, de-duplication, landing,
  live windowed aggregation).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

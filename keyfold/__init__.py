"""keyfold: keyed-log analytics on Spark.

Decode, filter and re-key records of keyed logs, keep the latest value per
key, maintain running counts, balances and statistics, correct grouped counts
when a key's value changes, and expose results as tables, changelogs, topics
or live snapshots -- on batch DataFrames and on Structured Streaming.
"""

__version__ = "0.1.0"

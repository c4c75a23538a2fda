"""Keyed aggregates of logs: latest value per key, regrouped counts and
running (per-record) aggregates.

All of them are skew-safe: a key holding a third of the log never lands in a
single task.

* ``latest_per_key`` is a plain aggregation (``max`` of a struct led by the
  log order), so Spark combines map-side before the shuffle.
* ``regroup_count`` counts keys per current value with signed weights in one
  aggregation, keeping a zero row for every value ever seen.
* ``running_aggregate`` computes prefix aggregates ("the balance after each
  record") as a two-level scan.  The log is cut into chunks of bounded size
  per key; each chunk is scanned by a window, chunk totals are scanned per key
  to give each chunk its carry-in, and the two are combined.  A hot key spans
  many chunks and so many tasks, where one window over the key would put all
  of its records in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.topics import LOG_ORDER

# Default chunk width of the running scan, in offsets.  A key's records live
# in one topic partition, whose offsets are unique, so a chunk holds at most
# this many records of a key per partition.
CHUNK_OFFSETS = 1 << 20

_OPS = {"sum": F.sum, "max": F.max, "min": F.min}


def latest_per_key(df: DataFrame, keys: list[str], values: list[str],
                   order: list[str] = LOG_ORDER) -> DataFrame:
    """One row per key: the values (and order columns) of its last record in
    ``order``.  Order columns must identify a record uniquely."""
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))
    return (df.groupBy(*keys).agg(last.alias("_last"))
            .select(*keys, *[F.col("_last")[c].alias(c) for c in values + order]))


def regroup_count(history: DataFrame, current: DataFrame, value: str,
                  count: str = "count") -> DataFrame:
    """Count keys per value of ``current`` (one row per key), with a zero row
    for every value that appears in ``history`` but holds no key now.

    One aggregation with weights 1 (current rows) and 0 (history rows), so
    history rows collapse map-side and no join is needed.
    """
    weighted = (current.select(F.col(value), F.lit(1).cast("bigint").alias("_w"))
                .unionByName(history.select(F.col(value), F.lit(0).cast("bigint").alias("_w"))))
    return weighted.groupBy(value).agg(F.sum("_w").alias(count))


def signed_deltas(df: DataFrame, value: str, previous: str, order: list[str],
                  step: str = "step", delta: str = "delta") -> DataFrame:
    """Turn value changes into signed deltas for regrouping.

    Each row moves its key from ``previous`` (if not null) to ``value``: a -1
    for the old value (step 0) and a +1 for the new one (step 1).
    """
    move = lambda n, to, by: F.struct(F.lit(n).alias(step), F.col(to).alias(value), F.lit(by).cast("bigint").alias(delta))
    moves = df.select(*order, F.explode(F.array(move(0, previous, -1), move(1, value, 1))).alias("_move"))
    return (moves.where((F.col("_move")[step] == 1) | F.col("_move")[value].isNotNull())
            .select(*order, *[F.col("_move")[c].alias(c) for c in (step, value, delta)]))


def running_aggregate(df: DataFrame, by: list[str], order: list[str],
                      aggs: dict[str, tuple[str, Column]], *,
                      chunk: Column | None = None, inclusive: bool = True,
                      chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Add prefix aggregates per ``by`` group in ``order``.

    ``aggs`` maps an output column to ``(op, expr)`` with ``op`` one of
    ``sum``, ``max``, ``min``; a count is ``("sum", lit(1))`` and "the last
    value so far" is ``("max", struct(order..., value))``.  With
    ``inclusive`` the current row takes part (the running value after the
    record); without, only strictly earlier rows do (null or 0 when none).

    ``chunk`` must not decrease along ``order`` within a group; by default it
    is ``floor(order[0] / chunk_offsets)``, which suits offset-led orders.
    """
    chunk_col = chunk if chunk is not None else F.floor(F.col(order[0]) / F.lit(chunk_offsets))
    inputs = {f"_in_{name}": expr for name, (_, expr) in aggs.items()}
    # As a struct, a null key equals itself, so the join below is a plain equality on the
    # columns that the scan is partitioned by: records are shuffled once, totals are small.
    # A chunk that is never null adds no filter to one of the two branches over ``d``, so
    # Spark computes what they share, such as a dedupe, once.
    d = df.withColumns({**inputs, "_key": F.struct(*by), "_chunk": F.coalesce(chunk_col, F.lit(0))})

    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy("_key", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = d.withColumns({f"_loc_{name}": _OPS[op](F.col(f"_in_{name}")).over(local_w) for name, (op, _) in aggs.items()})
    totals = d.groupBy("_key", "_chunk").agg(*[_OPS[op](F.col(f"_in_{name}")).alias(f"_tot_{name}")
                                               for name, (op, _) in aggs.items()])
    carry_w = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(F.col("_key").alias("_r_key"), F.col("_chunk").alias("_r_chunk"),
                            *[_OPS[op](F.col(f"_tot_{name}")).over(carry_w).alias(f"_car_{name}")
                              for name, (op, _) in aggs.items()])

    joined = local.join(carries, (F.col("_key") == F.col("_r_key")) & (F.col("_chunk") == F.col("_r_chunk")))
    out = {}
    for name, (op, _) in aggs.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if op == "sum":
            out[name] = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        elif op == "max":
            out[name] = F.greatest(loc, car)
        else:
            out[name] = F.least(loc, car)
    drop = [*inputs, "_key", "_chunk", "_r_key", "_r_chunk", *[f"_{part}_{n}" for part in ("loc", "car") for n in aggs]]
    return joined.withColumns(out).drop(*drop)


def time_chunks(records: DataFrame) -> Column:
    """Chunks of record time (column ``ts``) for running scans in time order
    over the decoded rows of a topic's ``records``.

    They hold about CHUNK_OFFSETS records of the whole topic on average, so a
    key with a third of the log spreads over many tasks.
    """
    n, first, last = records.agg(F.count(F.lit(1)), F.min(F.unix_seconds("timestamp")),
                                 F.max(F.unix_seconds("timestamp"))).first()
    seconds = max(1, (last - first + 1) * CHUNK_OFFSETS // n) if n else 1
    return F.floor(F.unix_seconds("ts") / F.lit(seconds))

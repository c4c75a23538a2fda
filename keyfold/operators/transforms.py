"""Record-level transformations of keyed streams (batch or streaming).

These are the stream operators of a keyed log, expressed as column
expressions so they stay inside whole-stage codegen and work unchanged on a
streaming DataFrame:

* ``filter_records``  -- keep records satisfying a predicate;
* ``map_values``      -- replace the value, keep the key;
* ``select_key``      -- derive a new key from the record;
* ``map_records``     -- replace key and value together;
* ``flat_map_values`` -- one record per element of an array, keeping the key;
* ``flat_map_rows``   -- one record per row that a Python generator yields.

All but the last stay JVM-side. Each of them accepts a ``Column`` (which may be a ``pandas_udf`` call for logic that
has no built-in expression) or a Python callable taking the record's columns
as ``Column`` objects and returning one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.udtf import UserDefinedTableFunction

ColumnFn = Column | Callable[..., Column]


def _resolve(fn: ColumnFn) -> Column:
    if isinstance(fn, Column):
        return fn
    return fn(F.col("key"), F.col("value"))


def filter_records(df: DataFrame, predicate: ColumnFn) -> DataFrame:
    """Keep the records for which ``predicate(key, value)`` is true."""
    return df.where(_resolve(predicate))


def map_values(df: DataFrame, fn: ColumnFn) -> DataFrame:
    """Replace each value by ``fn(key, value)``; the key is unchanged."""
    return df.withColumn("value", _resolve(fn))


def select_key(df: DataFrame, fn: ColumnFn) -> DataFrame:
    """Replace each key by ``fn(key, value)``; the value is unchanged."""
    return df.withColumn("key", _resolve(fn))


def map_records(df: DataFrame, key_fn: ColumnFn, value_fn: ColumnFn) -> DataFrame:
    """Replace key and value together; both functions see the old record."""
    new_key, new_value = _resolve(key_fn), _resolve(value_fn)
    return df.withColumns({"key": new_key, "value": new_value})


def flat_map_values(df: DataFrame, fn: ColumnFn, position: str | None = None) -> DataFrame:
    """Expand each record into one record per element of ``fn(key, value)``
    (an array column), keeping the key and the other columns.

    A record whose array is empty or null gives no records.  With
    ``position``, a column of that name holds each element's 0-based index.
    """
    arr = _resolve(fn)
    others = [c for c in df.columns if c != "value"]
    if position:
        return df.select(*others, F.posexplode(arr).alias(position, "value"))
    return df.select(*others, F.explode(arr).alias("value"))


def table_function(fn: Callable[..., Iterator[tuple]], returns: str) -> UserDefinedTableFunction:
    """A Python generator function as a table function with the columns ``returns``.

    Pass it to ``flat_map_rows``, or register it with ``spark.udtf.register`` and
    call it from SQL: ``SELECT ... FROM records, LATERAL name(key, value)``.
    """
    class Rows:
        def eval(self, *args):
            yield from fn(*args)
    return F.udtf(Rows, returnType=returns)


def flat_map_rows(df: DataFrame, fn: UserDefinedTableFunction, *args: str, keep_empty: bool = False) -> DataFrame:
    """Join each record to the rows that ``fn`` yields for its columns ``args`` (key and value by default).

    Unlike ``flat_map_values`` it builds no array column, and the rows may have
    several columns. The rows of one record are held by a Python worker until the
    record is done. A record without rows is dropped; with ``keep_empty`` it stays
    once, with nulls. Columns of ``df`` must differ from those of ``fn``.
    """
    rows = fn(*(F.col(c).outer() for c in args or ("key", "value")))
    return df.lateralJoin(rows, F.lit(True), "left") if keep_empty else df.lateralJoin(rows)

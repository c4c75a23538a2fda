"""User-supplied seeded folds per key, in record order, batch or streaming.

``fold_by_key`` applies ``step(acc, record) -> acc`` to each key's records in
``order``, starting from ``seed`` -- the shape of a stream's
``aggregate(initializer, aggregator)``.  No merge function is needed, so the
fold may be any sequential computation.  It emits the accumulator after every
record (``emit="each"``) or once per key (``emit="final"``).

Batch plan: records are hash-partitioned by key and sorted within
partitions, then one ``mapInPandas`` pass folds each partition's sorted run;
no group is ever materialised, so memory stays at one Arrow batch.  A general
fold is sequential, so each key's records are folded by one task.  When the
fold is a monoid -- a ``combine(earlier, later)`` merges two accumulators and
the seed is its identity -- pass ``combine``: the key's log is then cut into
chunks folded in parallel, the small table of chunk accumulators is folded
per key into carries, and each chunk's results are combined with its carry,
so a hot key spreads over many tasks.

Streaming plan: ``applyInPandasWithState`` keeps the accumulator as state and
folds each micro-batch's records of a key in ``order``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..session import run_dir
from .aggregates import CHUNK_OFFSETS

Step = Callable[[dict, dict], dict]
ColumnStep = Callable[[dict, dict[str, np.ndarray]], dict[str, np.ndarray]]
Combine = Callable[[dict, dict], dict]


def _fields(schema: str | T.StructType) -> list[str]:
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return [f.name for f in st.fields]


def _out_schema(df: DataFrame, key: str, order: list[str], acc_schema: str, emit: str) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = [f"{key} {types[key]}"]
    if emit == "each":
        cols += [f"{c} {types[c]}" for c in order]
    return ", ".join(cols) + ", " + acc_schema


def _folded(frames: Iterator[pd.DataFrame], keys: list[str], seed: dict, step: Step | ColumnStep,
            names: list[str], columns: bool) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Each frame's ``keys`` and order columns with the accumulator after every
    record, and where its runs of equal keys start. Runs continue over frames."""
    current, acc = None, None
    for pdf in frames:
        if pdf.empty:
            continue
        data = {c: pdf[c].to_numpy() for c in pdf.columns}
        change = np.ones(len(pdf), bool)
        change[1:] = np.logical_or.reduce([data[c][1:] != data[c][:-1] for c in keys])
        starts = np.flatnonzero(change)
        records = None if columns else pdf.to_dict("records")
        rows: list = []
        for i, j in zip(starts, [*starts[1:], len(pdf)]):
            key = tuple(data[c][i] for c in keys)
            if key != current:
                current, acc = key, dict(seed)
            if columns:
                run = step(acc, {c: v[i:j] for c, v in data.items()})
                acc = {n: run[n][-1] for n in names}
                rows.append(run)
            else:
                for rec in records[i:j]:
                    acc = step(acc, rec)
                    rows.append(acc)
        after = {n: np.concatenate([r[n] for r in rows]) if columns else [r[n] for r in rows] for n in names}
        yield pdf.assign(**after), starts


def _last_of_runs(folded: Iterator[tuple[pd.DataFrame, np.ndarray]], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The last row of each run of equal keys."""
    held = None
    for pdf, starts in folded:
        ends = pdf.iloc[[*(starts[1:] - 1), len(pdf) - 1]]
        if held is not None and any(held[c].iloc[0] != pdf[c].iloc[0] for c in keys):
            yield held
        if len(ends) > 1:
            yield ends.iloc[:-1]
        held = ends.iloc[-1:]
    if held is not None:
        yield held


def fold_by_key(df: DataFrame, key: str, order: list[str], seed: dict, step: Step | ColumnStep,
                acc_schema: str, emit: str = "final", combine: Combine | None = None,
                chunk_offsets: int = CHUNK_OFFSETS, columns: bool = False) -> DataFrame:
    """Fold each key's records in ``order`` with ``step``; see module doc.

    ``acc_schema`` is the DDL of the accumulator's fields; ``seed`` and the
    values ``step`` returns are dicts with those fields.  ``step`` receives
    each record as a dict of its columns.  With ``combine``, the fold runs
    chunked (``chunk_offsets`` of ``order[0]`` per chunk) and in parallel.

    With ``columns``, ``step`` folds many records at a time: it receives the
    accumulator and a run of one key's records as numpy columns, and returns
    the accumulator after each of them, again as columns.  ``combine`` must then
    take columns as well as single values.
    """
    if emit not in ("each", "final"):
        raise ValueError("emit must be 'each' or 'final'")
    names = _fields(acc_schema)
    out_schema = _out_schema(df, key, order, acc_schema, emit)
    keys = [key] if combine is None else [key, "_chunk"]
    rows = df if combine is None else df.withColumn("_chunk", F.floor(F.col(order[0]) / F.lit(chunk_offsets)))
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    kept = keys + (order if emit == "each" else [])
    schema = ", ".join([*(f"{c} {types[c]}" for c in kept), acc_schema])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folded = _folded(frames, keys, seed, step, names, columns)
        for pdf in (pdf for pdf, _ in folded) if emit == "each" else _last_of_runs(folded, keys):
            yield pdf[[*kept, *names]]

    local = ordered.mapInPandas(run, schema)
    if combine is None:
        return local
    if emit == "final":
        return _carries(local, key, types[key], acc_schema, seed, combine, totals=True)

    # Two steps read the folded chunks, so they are written once: no record is folded twice.
    path = run_dir(df.sparkSession, "fold")
    local.write.parquet(path)
    local = df.sparkSession.read.schema(schema).parquet(path)
    last = local.groupBy(*keys).agg(F.max_by(F.struct(*names), F.struct(*order)).alias("_acc")).select(*keys, "_acc.*")
    carries = _carries(last, key, types[key], acc_schema, seed, combine, totals=False)
    joined = local.join(carries.select(*keys, "_first", *[F.col(n).alias(f"_c_{n}") for n in names]), keys)
    # A key's first chunk carries the seed, the identity of the merge, so its
    # rows are already final; only later chunks are merged with their carry.
    out_names = _fields(out_schema)

    def apply_carry(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            if columns:
                merged = combine({n: pdf[f"_c_{n}"].to_numpy() for n in names}, {n: pdf[n].to_numpy() for n in names})
            else:
                rows = [combine({n: r[f"_c_{n}"] for n in names}, {n: r[n] for n in names}) for r in pdf.to_dict("records")]
                merged = {n: [r[n] for r in rows] for n in names}
            yield pdf.assign(**merged)[out_names]

    return joined.where("_first").select(*out_names).unionByName(
        joined.where("not _first").mapInPandas(apply_carry, out_schema))


def _carries(last: DataFrame, key: str, key_type: str, acc_schema: str, seed: dict, combine: Combine,
             totals: bool) -> DataFrame:
    """What the chunks before each chunk add up to, from the chunks' last
    accumulators; with ``totals``, each key's merge of all its chunks instead."""
    names = _fields(acc_schema)
    out = [key] if totals else [key, "_chunk", "_first"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, carry = None, None
        for pdf in frames:
            rows = []
            for rec in pdf.to_dict("records"):
                first = carry is None or rec[key] != current
                if first:
                    if totals and carry is not None:
                        rows.append({key: current, **carry})
                    current, carry = rec[key], dict(seed)
                if not totals:
                    rows.append({key: current, "_chunk": rec["_chunk"], "_first": first, **carry})
                carry = combine(carry, {n: rec[n] for n in names})
            if rows:
                yield pd.DataFrame(rows, columns=[*out, *names])
        if totals and carry is not None:
            yield pd.DataFrame([{key: current, **carry}], columns=[*out, *names])

    schema = f"{key} {key_type}, " + ("" if totals else "_chunk bigint, _first boolean, ") + acc_schema
    return last.repartition(key).sortWithinPartitions(key, "_chunk").mapInPandas(run, schema)


def fold_by_key_stream(df: DataFrame, key: str, order: list[str], seed: dict, step: Step,
                       acc_schema: str, emit: str = "final") -> DataFrame:
    """Streaming form of ``fold_by_key``: the accumulator is per-key state.

    With ``emit="each"`` the result is an append stream of one row per
    record; with ``emit="final"`` an append stream of each key's accumulator
    after every micro-batch that touched it (upsert it by key downstream).
    Micro-batches must arrive in ``order``.
    """
    acc_names = _fields(acc_schema)
    out_schema = _out_schema(df, key, order, acc_schema, emit)
    out_names = _fields(out_schema)

    def run(k: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(frames), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable")
        acc = dict(zip(acc_names, state.get)) if state.exists else dict(seed)
        rows = []
        for rec in pdf.to_dict("records"):
            acc = step(acc, rec)
            if emit == "each":
                rows.append({key: k[0], **{c: rec[c] for c in order}, **acc})
        if emit == "final":
            rows.append({key: k[0], **acc})
        state.update(tuple(acc[n] for n in acc_names))
        yield pd.DataFrame(rows, columns=out_names)

    return df.groupBy(key).applyInPandasWithState(
        run, out_schema, acc_schema, "append", GroupStateTimeout.NoTimeout)

"""Per-key state functions for ``applyInPandasWithState``.

Spark's streaming aggregates cover counts and sums, but two steps of the
applications need state that an aggregate cannot express:

* **retraction** -- when a user changes colour, the old colour must lose the
  user.  ``color_moves`` keeps each user's current colour and emits signed
  deltas, which an update-mode ``groupBy(color).sum()`` downstream turns into
  counts;
* **redelivery** -- a record counts once however often it is delivered.
  ``unseen_records`` keeps the ranges of offsets seen so far, where
  ``dropDuplicates`` would keep a row for every record for ever.

Rows of one key arrive as an iterator of pandas frames in no particular order;
both functions are vectorised over them and never hold more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

MOVES_SCHEMA = "color string, delta bigint"
COLOR_STATE_SCHEMA = "color string, offset bigint, partition int"


def color_moves(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Signed colour deltas of one user's kept votes in a micro-batch.

    Over a run of votes the intermediate colours are entered and left again,
    so the net effect is -1 for the colour held before the batch and +1 for
    the last vote's colour.  Every colour the user touched gets a row (net 0
    for intermediate ones) so that each colour that ever received a vote has
    a count row, zero included.  The state keeps the log position of the
    current vote, so a vote older than it (arriving late) changes nothing.
    """
    previous = state.get if state.exists else None
    touched: set[str] = set()
    last = None
    for pdf in frames:
        if pdf.empty:
            continue
        touched.update(pdf["color"].tolist())
        top = pdf.nlargest(1, ["offset", "partition"]).iloc[0]
        pos = (int(top["offset"]), int(top["partition"]))
        if last is None or pos > last[0]:
            last = (pos, top["color"])
    if last is None:
        return
    deltas = dict.fromkeys(touched, 0)
    if previous is None or last[0] > (previous[1], previous[2]):
        if previous is not None:
            deltas[previous[0]] = deltas.get(previous[0], 0) - 1
        deltas[last[1]] += 1
        state.update((last[1], last[0][0], last[0][1]))
    yield pd.DataFrame({"color": list(deltas), "delta": np.array(list(deltas.values()), dtype="int64")})


SEEN_STATE_SCHEMA = "first array<bigint>, last array<bigint>"
#: Offsets of a partition whose seen ranges share one state row.
BLOCK_OFFSETS = 1 << 16


def add_offsets(first: np.ndarray, last: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted disjoint ranges with ``new`` offsets added; ranges that touch become one."""
    first, last = np.concatenate([first, new]), np.concatenate([last, new])
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    start = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1))
    return first[start], reach[np.append(start[1:], len(first)) - 1]


def unseen_records(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The records of one block of offsets that were not delivered before, each once."""
    first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
    for pdf in frames:
        pdf = pdf.drop_duplicates("offset")
        offsets = pdf["offset"].to_numpy(np.int64)
        if len(first):
            at = np.searchsorted(first, offsets, "right") - 1
            fresh = (at < 0) | (offsets > last[at])
            pdf, offsets = pdf[fresh], offsets[fresh]
        if len(pdf):
            first, last = add_offsets(first, last, offsets)
            yield pdf.drop(columns="block")
    state.update((first.tolist(), last.tolist()))


def distinct_stream(records: DataFrame) -> DataFrame:
    """A stream's records without redelivered copies, in any order of arrival.

    The state is one row for each block of a partition's offsets. A block without
    gaps is one range, so the state follows the log's gaps, not its records.
    """
    blocks = records.withColumn("block", F.floor(F.col("offset") / F.lit(BLOCK_OFFSETS)))
    return blocks.groupBy("partition", "block").applyInPandasWithState(
        unseen_records, records.schema, SEEN_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

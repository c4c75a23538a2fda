"""Interpolated modified Kneser-Ney n-gram model, counted and applied at scale.

Words get numbers, common words the small ones, so n-grams pack into a few bytes.
N-grams are dealt to shards by the word before their last one. A shard thus holds
all counts that its n-grams' probabilities need but two: how many different words
each word follows, and the pairs of words too common for one shard. Both have files
of their own. Texts are scored where the counts are: their n-grams go to the shards,
and each shard gives back one sum for each text. No task needs more than one
shard's counts, whatever the size of the model.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.token_files import open_store
from keyfold.llm.words import LOWER_CODES, MULTIPLIER, U64, mix, slices, word_spans
from keyfold.session import run_dir

#: Words in the longest n-grams, unless the caller says otherwise.
ORDER = 3
#: Hash of the end token.
END = mix(np.array([1], U64))[0]
#: Numbers of words that the model lacks, of what stands before a text's first word, and of the first word.
UNKNOWN, BEGIN, FIRST = 0, 1, 2
#: N-grams that a task holds before it hands them on.
HELD = 2_000_000
#: Tokens of training text for each shard of n-grams.
SHARD_TOKENS = 3_000_000
#: Input splits for each shard of words.
SPLITS_PER_SHARD = 4
#: Blocks of counts, and descriptions of files: those have a path.
ROWS = "shard int, kind string, keys binary, counts binary, path string, size long, total long, n array<long>"
ARROW_ROWS = pa.schema([("shard", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("counts", pa.binary()),
                        ("path", pa.string()), ("size", pa.int64()), ("total", pa.int64()), ("n", pa.list_(pa.int64()))])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words and its end token, and the texts' offsets in them."""
    words = word_spans(texts)
    offsets = words.doc + np.arange(len(words.doc))
    h = np.full(offsets[-1], END, U64)
    h[np.arange(len(words.start)) + words.owner()] = words.hashes(LOWER_CODES)
    return h, offsets


def ngrams(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """One row for each token: the ``order`` - 1 tokens before it, then itself."""
    place = np.arange(len(ids)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.full((len(ids), order), BEGIN, U64)
    for back in range(order):
        inside = np.flatnonzero(place >= back)
        out[inside, order - 1 - back] = ids[inside - back]
    return out


def key(grams: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row; a single word is its own."""
    out = grams[:, 0]
    for k in range(1, grams.shape[1]):
        out = mix(out * U64(MULTIPLIER) + grams[:, k])
    return out


def merge(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their counts (rows; default: one each), and a place of each key."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    if counts is None:
        return ordered[first], np.diff(np.append(first, len(keys))), order[first]
    return ordered[first], np.add.reduceat(counts[order], first, axis=0) if len(keys) else counts, order[first]


def look_up(stored: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of each wanted key among the sorted stored ones; zeros where it is not there.

    Equal keys side by side are looked up once.
    """
    first = np.flatnonzero(np.append(True, wanted[1:] != wanted[:-1])[:len(wanted)])
    out = np.zeros((len(first), *values.shape[1:]), float if values.dtype.kind == "f" else np.int64)
    if len(stored):
        order = np.argsort(wanted[first])
        ordered = wanted[first[order]]
        at = np.minimum(np.searchsorted(stored, ordered), len(stored) - 1)
        hit = stored[at] == ordered
        out[order[hit]] = values[at[hit]]
    return np.repeat(out, np.diff(np.append(first, len(wanted))), axis=0)


def by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its rows, in their order."""
    order = np.argsort(narrow(shard), kind="stable")
    own, first = np.unique(shard[order], return_index=True)
    return zip(own.tolist(), np.split(order, first[1:]))


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts as the shortest unsigned numbers, of up to 64 bits, that hold them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def pack(rows: np.ndarray, steps: int = 0) -> bytes:
    """Rows of whole numbers, compressed column by column; the first ``steps`` columns as steps from row to row."""
    parts = []
    for k in range(rows.shape[1]):
        x = rows[:, k].astype(U64)
        if k < steps:
            step = np.diff(x, prepend=U64(0)).view(np.int64)
            x = ((step << 1) ^ (step >> 63)).view(U64)
        x = narrow(x)
        parts += [bytes([x.itemsize]), x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()]
    data = b"".join(parts)
    return np.array([len(rows), len(data)], U64).tobytes() + pa.compress(data, "zstd", asbytes=True)


def unpack_rows(data: bytes, columns: int, steps: int = 0) -> np.ndarray:
    n, size = np.frombuffer(data, U64, 2).tolist()
    data = np.frombuffer(pa.decompress(memoryview(data)[16:], size, "zstd"), np.uint8)
    out, at = np.empty((n, columns), U64), 0
    for k in range(columns):
        width = int(data[at])
        x = np.ascontiguousarray(data[at + 1:at + 1 + n * width].reshape(width, n).T).view(f"u{width}")[:, 0].astype(U64)
        if k < steps:
            x = np.cumsum((x >> U64(1)) ^ (U64(0) - (x & U64(1))), dtype=U64)
        out[:, k], at = x, at + 1 + n * width
    return out


def steps(columns: int) -> int:
    """The columns of n-grams that are packed as steps: all before the last, or the only one."""
    return max(1, columns - 1)


def alike(grams: np.ndarray) -> np.ndarray:
    """An order in which n-grams with the same words before the last stand side by side, which packs well."""
    if grams.shape[1] < 3:
        return np.argsort(grams[:, 0])
    return np.argsort((grams[:, -2] << U64(32)) + grams[:, -3])


def blocks(kind: str, shard: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard that has keys (rows of one or more numbers)."""
    own = [(s, keys[at], counts[at].reshape(len(at), -1)) for s, at in by_shard(shard)] if len(keys) else []
    return packed_rows(shard=[s for s, _, _ in own], kind=[kind] * len(own), keys=[pack(k, steps(k.shape[1])) for _, k, _ in own],
                       counts=[pack(c) for _, _, c in own])


def packed_rows(**columns: list) -> pa.RecordBatch:
    n = len(columns["shard"])
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in ARROW_ROWS],
                                      schema=ARROW_ROWS)


def unpack(group: pa.Table, kind: str, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts in a group's blocks of one kind, as rows."""
    keys, counts = [np.zeros((0, columns), U64)], [np.zeros((0, 1), np.int64)]
    for own, k, c in zip(group.column("kind").to_pylist(), group.column("keys"), group.column("counts")):
        if own == kind:
            keys.append(unpack_rows(k.as_py(), columns, steps(columns)))
            counts.append(unpack_rows(c.as_py(), 1).astype(np.int64))
    return np.concatenate(keys), np.concatenate(counts)


def save(folder: str, *parts: bytes | np.ndarray) -> str:
    """Write parts one after the other to a new file in the shared folder."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for x in parts:
            out.write(x if isinstance(x, bytes) else np.ascontiguousarray(x).tobytes())
    return f"{folder}/{name}"


def load(uri: str) -> bytes:
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as source:
        return source.read()


@lru_cache(maxsize=1024)
def mapped(uri: str) -> np.ndarray:
    """A file's bytes, mapped into memory: a machine keeps one copy of the pages in use."""
    store, path = open_store(uri)
    if store.type_name == "local":
        return np.memmap(path, np.uint8, "r")
    with store.open_input_stream(path, compression=None) as source, tempfile.NamedTemporaryFile(delete=False) as copy:
        shutil.copyfileobj(source, copy)
    data = np.memmap(copy.name, np.uint8, "r")
    os.unlink(copy.name)  # the private copy is gone from the folder once it is mapped
    return data


def tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def statistics(counts: np.ndarray) -> np.ndarray:
    """For each count: itself, and whether it is 1, 2 or more."""
    return np.column_stack([counts, counts == 1, counts == 2, counts > 2])


def count_words(shards: int):
    """Counts of the words in a task's text, as blocks by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, U64), np.zeros(0, np.int64))]

        def merged():
            return merge(*(np.concatenate(x) for x in zip(*parts)))[:2]
        for batch in slices(batches):
            parts.append(np.unique(tokens(batch.column("text"))[0], return_counts=True))
            if sum(len(k) for k, _ in parts[1:]) > HELD:
                parts = [merged()]
                if len(parts[0][0]) > HELD:
                    keys, n = parts.pop()
                    yield blocks("words", (keys % U64(shards)).astype(np.int64), keys[:, None], n)
                    parts = [(keys[:0], n[:0])]
        keys, n = merged()
        yield blocks("words", (keys % U64(shards)).astype(np.int64), keys[:, None], n)
    return run


def store_words(folder: str, shards: int, common: int):
    """Write a shard's words with their ranks by count, from which their numbers follow."""
    def run(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        keys, counts = unpack(group, "words")
        keys, counts, _ = merge(keys[:, 0], counts[:, 0])
        rank = np.empty(len(keys), U64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(keys), dtype=U64)
        often = np.flatnonzero(counts > common)
        return pa.Table.from_batches([packed_rows(
            shard=[shard], kind=["words"], path=[save(folder, keys, narrow(rank), narrow(counts))], size=[len(keys)],
            total=[int(counts.sum())],
            n=[np.column_stack([FIRST + rank[often].astype(np.int64) * shards + shard, counts[often]]).ravel().tolist()])])
    return run


def numbers(model: dict, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the training count of each hashed word."""
    words, index = np.unique(h, return_inverse=True)
    shards, out = model["word_shards"], np.zeros((len(words), 2), np.int64)
    for s, at in by_shard((words % U64(shards)).astype(np.int64)):
        path, n, top = model["words"].get(s, (None, 0, 0))
        if n:
            data, width = mapped(path), np.min_scalar_type(n - 1).itemsize
            stored, rank = data[:8 * n].view(U64), data[8 * n:(8 + width) * n].view(f"u{width}")
            counts = data[(8 + width) * n:]
            place = np.minimum(np.searchsorted(stored, words[at]), n - 1)
            hit = stored[place] == words[at]
            place, at = place[hit], at[hit]
            out[at, 0] = FIRST + rank[place].astype(np.int64) * shards + s
            out[at, 1] = counts.view(f"u{len(counts) // n}")[place]
    return out[index, 0].astype(U64), out[index, 1]


def gram_shard(model: dict, grams: np.ndarray) -> np.ndarray:
    """By the word before the last; the n-grams of a common one spread by the word before it."""
    at = grams[:, max(0, grams.shape[1] - 2)]
    spread = mix(at)
    if grams.shape[1] > 2 and len(model["common"]):
        parts = look_up(model["common"], model["parts"], at)
        often = np.flatnonzero(parts)
        spread[often] = mix(spread[often] + mix(grams[often, -3]) % parts[often].astype(U64))
    return (spread % U64(model["shards"])).astype(np.int64)


def count_grams(model: dict):
    """Counts of the longest n-grams in a task's text, as blocks by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def packed():
            grams = np.concatenate(parts)
            parts.clear()
            _, n, first = merge(key(grams))
            grams = grams[first]
            order = alike(grams)
            grams = grams[order]
            return blocks("grams", gram_shard(model, grams), grams, n[order])
        for batch in slices(batches):
            h, offsets = tokens(batch.column("text"))
            parts.append(ngrams(numbers(model, h)[0], offsets, model["order"]))
            if sum(map(len, parts)) > HELD:
                yield packed()
        if parts:
            yield packed()
    return run


def levels(grams: np.ndarray, counts: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """From the longest n-grams to pairs: rows, sorted keys and counts.

    Shorter n-grams are counted by the different words before them.
    """
    for n in range(grams.shape[1], 1, -1):
        keys, counts, first = merge(key(grams), counts)
        grams = grams[first]
        yield grams, keys, counts
        grams, counts = grams[:, 1:], None


def followers(model: dict, words: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """Counts of single words, as blocks by shard of words."""
    words, counts, _ = merge(words, counts)
    return blocks("single", ((words - U64(FIRST)) % U64(model["word_shards"])).astype(np.int64), words[:, None], counts)


def store_grams(folder: str, model: dict):
    """Write a shard's longest n-grams; hand on its single words, and the pairs that begin with common words."""
    def run(group: pa.Table) -> pa.Table:
        grams, counts = unpack(group, "grams", model["order"])
        counts = counts[:, 0]
        if model["order"] == 1:
            return pa.Table.from_batches([followers(model, grams[:, 0], counts)])
        n: list[int] = []
        for own, _, c in levels(grams, counts):
            if not n:
                order = alike(own)
                keys = pack(own[order], steps(model["order"]))
                path = save(folder, keys, pack(c[order][:, None]))
            often = np.isin(own[:, -2], model["common"]) & (own.shape[1] == 2 < model["order"])
            n += tally(c[~often])
        out = [packed_rows(shard=group.column("shard")[:1].to_pylist(), kind=["grams"], path=[path], size=[len(keys)], n=[n]),
               followers(model, own[~often, 1])]
        if often.any():
            own = own[often]
            out.append(blocks("pairs", np.searchsorted(model["common"], own[:, 0]), own[:, 1:], c[often]))
        return pa.Table.from_batches(out)
    return run


def store_pairs(folder: str, model: dict):
    """Write all pairs that begin with one common word; hand on their second words."""
    def run(group: pa.Table) -> pa.Table:
        words, counts = unpack(group, "pairs")
        words, counts, _ = merge(words[:, 0], counts[:, 0])
        return pa.Table.from_batches([
            packed_rows(shard=group.column("shard")[:1].to_pylist(), kind=["pairs"], size=[len(words)],
                        path=[save(folder, words, narrow(counts))],
                        n=[tally(counts) + statistics(counts).sum(axis=0).tolist()]),
            followers(model, words)])
    return run


def store_single(folder: str, model: dict):
    """Write the counts of a shard's single words in the order of their ranks."""
    def run(group: pa.Table) -> pa.Table:
        words, counts = unpack(group, "single")
        words, counts, _ = merge(words[:, 0], counts[:, 0])
        rank = ((words - U64(FIRST)) // U64(model["word_shards"])).astype(np.int64)
        ranked = np.zeros(int(rank.max()) + 1, np.int64)
        ranked[rank] = counts
        return pa.Table.from_batches([packed_rows(
            shard=group.column("shard")[:1].to_pylist(), kind=["single"], path=[save(folder, narrow(ranked))],
            size=[len(ranked)], n=[tally(counts) + statistics(counts).sum(axis=0).tolist()])])
    return run


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    n = np.maximum(np.asarray(n, float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(x if 0 < x < k else k / 2 for k, x in enumerate(d, 1))])


def train(spark: SparkSession, docs: DataFrame, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> dict:
    """Count ``text`` (null: empty) and write a model of n-grams up to ``order`` words to the shared folder.

    Returns its description: the files of words, n-grams and pairs, with the totals
    that all probabilities share. A shard holds the n-grams of about ``shard_tokens``
    tokens, so larger texts make more shards, not larger ones.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    folder = run_dir(spark, "ngram-model")
    docs = docs.select(F.col("text").cast("string"))
    word_shards = docs.rdd.getNumPartitions() // SPLITS_PER_SHARD + 1

    def stored(rows: DataFrame, run, name: str) -> tuple[DataFrame, list]:
        """Blocks handed on, and the descriptions of the files: one for each shard."""
        rows.groupBy("shard").applyInArrow(run, ROWS).write.parquet(f"{folder}/{name}")
        rows = spark.read.schema(ROWS).parquet(f"{folder}/{name}")
        return rows.where("path is null"), rows.where("path is not null").drop("keys", "counts").collect()

    _, files = stored(docs.mapInArrow(count_words(word_shards), ROWS),
                      store_words(f"{folder}/files", word_shards, shard_tokens // 2), "words")
    total = sum(r.total for r in files)
    common = np.array(sorted(tuple(x) for r in files for x in np.reshape(r.n, (-1, 2)).tolist()), np.int64).reshape(-1, 2)
    model = {"order": order, "word_shards": word_shards, "words": {r.shard: (r.path, r["size"], 0) for r in files},
             "total": total, "size": sum(r["size"] for r in files), "shards": total // shard_tokens + 1,
             "common": common[:, 0].astype(U64), "parts": common[:, 1] // (shard_tokens // 2) + 1}
    single, files = stored(docs.mapInArrow(count_grams(model), ROWS), store_grams(f"{folder}/files", model), "grams")
    n = np.sum([r.n for r in files], axis=0, dtype=np.int64).reshape(-1, 4) if files else np.zeros((order - 1, 4), np.int64)
    grams, pairs = {r.shard: (r.path, r["size"]) for r in files}, {}
    if order > 2 and len(common):
        more, files = stored(single.where("kind = 'pairs'"), store_pairs(f"{folder}/files", model), "pairs")
        single = single.where("kind = 'single'").union(more)
        pairs = {r.shard: (r.path, r["size"], r.n[4:]) for r in files}
        n[-1] += np.sum([r.n[:4] for r in files], axis=0, dtype=np.int64)
    _, files = stored(single, store_single(f"{folder}/files", model), "single")
    sums = np.sum([r.n for r in files], axis=0, dtype=np.int64) if files else np.zeros(8, np.int64)
    return model | {"grams": grams, "pairs": pairs, "single": {r.shard: (r.path, r["size"]) for r in files},
                    "statistics": sums[4:], "discounts": [discounts(x) for x in (sums[:4], *n[::-1])]}


def shares(sums: np.ndarray, d: np.ndarray) -> np.ndarray:
    """All counts after some words, and the share of them that discounts leave to shorter n-grams."""
    return np.column_stack([sums[:, 0], sums[:, 1:] @ d[1:] / np.maximum(sums[:, 0], 1)])


class Shard:
    """The counts of one shard, ready to give probabilities."""

    def __init__(self, model: dict, shard: int):
        self.model, self.levels = model, []
        if shard in model["grams"]:
            path, size = model["grams"][shard]
            data = load(path)
            for grams, keys, counts in levels(unpack_rows(data[:size], model["order"], steps(model["order"])),
                                              unpack_rows(data[size:], 1)[:, 0].astype(np.int64)):
                before, sums, _ = merge(key(grams[:, :-1]), statistics(counts))
                self.levels.insert(0, (keys, counts, before, shares(sums, model["discounts"][grams.shape[1] - 1])))

    def single(self, words: np.ndarray) -> np.ndarray:
        out, shards = np.zeros(len(words), np.int64), self.model["word_shards"]
        known = np.flatnonzero(words >= FIRST)
        place = words[known].astype(np.int64) - FIRST
        for s, at in by_shard(place % shards):
            path, n = self.model["single"][s]
            data = mapped(path)
            out[known[at]] = data.view(f"u{len(data) // n}")[place[at] // shards]
        return out

    def pairs(self, grams: np.ndarray, count: np.ndarray, rest: np.ndarray) -> None:
        """Put in the counts of pairs that begin with common words: this shard has only a part of them."""
        common = self.model["common"]
        for word in np.intersect1d(grams[:, 0], common):
            if (found := self.model["pairs"].get(int(np.searchsorted(common, word)))) is not None:
                path, n, sums = found
                at, data = np.flatnonzero(grams[:, 0] == word), mapped(path)
                count[at] = look_up(data[:8 * n].view(U64), data[8 * n:].view(f"u{len(data) // n - 8}"), grams[at, 1])
                rest[at] = shares(np.array([sums]), self.model["discounts"][1])

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """How likely each row's last word is after the words before it."""
        order = self.model["order"]
        p = np.full(len(grams), 1 / (self.model["size"] + 1))
        for n, d in enumerate(self.model["discounts"], 1):
            own = grams[:, order - n:]
            if n == 1:  # nothing stands before: one row for all words
                count, rest = self.single(own[:, 0]), shares(self.model["statistics"][None, :], d)
            elif self.levels:
                keys, counts, before, left = self.levels[n - 2]
                count, rest = look_up(keys, counts, key(own)), look_up(before, left, key(own[:, :-1]))
                if n == 2 < order:
                    self.pairs(own, count, rest)
            else:
                break
            total = rest[:, 0]
            p = (count - d[np.minimum(count, 3)]) / np.maximum(total, 1) + np.where(total > 0, rest[:, 1], 1) * p
        return p


#: N-grams to score, by shard, and what is known of their texts, by chunk: there the shard is negative.
ASKED = "shard long, chunk long, data binary"
#: Columns of what is known of a text: whether it has an id, the id, tokens, known tokens, bits of the base score.
KNOWN = 5
#: Last bits of a shard's sums that are not handed on: 36 of the 52 after the point remain.
DROPPED = U64(16)


def ask(model: dict):
    """The n-grams of a task's texts, in chunks, each with the place of its text in the chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, grams, texts = TaskContext.get().partitionId() << 32, [], []

        def packed():
            rows, about = np.concatenate(grams), np.concatenate(texts)
            owner = np.repeat(np.arange(len(about), dtype=U64), about[:, 2].astype(np.int64))
            order = alike(rows)
            rows = np.column_stack([rows, owner])[order]
            own = [(s, pack(rows[at], steps(model["order"]))) for s, at in by_shard(gram_shard(model, rows[:, :-1]))]
            grams.clear()
            texts.clear()
            return pa.RecordBatch.from_pydict({"shard": [s for s, _ in own] + [-1 - chunk], "chunk": [chunk] * (len(own) + 1),
                                               "data": [x for _, x in own] + [pack(about)]})
        for batch in slices(batches):
            h, offsets = tokens(batch.column("text"))
            ids, seen = numbers(model, h)
            base = np.log10((seen + 1) / (model["total"] + model["size"] + 1))
            doc = batch.column("doc_id")
            sums = lambda x: np.add.reduceat(x, offsets[:-1])
            grams.append(ngrams(ids, offsets, model["order"]))
            texts.append(np.column_stack([x.view(U64) for x in (
                doc.is_valid().to_numpy(False).astype(np.int64), doc.fill_null(0).to_numpy(), np.diff(offsets),
                sums((seen > 0).astype(np.int64)), sums(base))]))
            if sum(map(len, grams)) > HELD:
                yield packed()
                chunk += 1
        if grams:
            yield packed()
    return run


def answer(model: dict):
    """For each chunk that asks a shard: its texts' sums of log10 probabilities, to ten digits."""
    def run(group: pa.Table) -> pa.Table:
        number = group.column("shard")[0].as_py()
        if number < 0:
            return group
        shard, out = Shard(model, number), []
        for data in group.column("data"):
            rows = unpack_rows(data.as_py(), model["order"] + 1, steps(model["order"]))
            owner = rows[:, -1].astype(np.int64)
            sums = np.bincount(owner, np.log10(shard.probabilities(rows[:, :-1])))
            at = np.unique(owner)
            out.append(pack(np.column_stack([at.astype(U64), sums[at].view(U64) >> DROPPED]), 1))
        return pa.table({"shard": group.column("shard"), "chunk": group.column("chunk"), "data": pa.array(out, pa.binary())})
    return run


def add_up(model: dict):
    """One row for each text of a chunk."""
    def run(group: pa.Table) -> pa.Table:
        rows = list(zip(group.column("shard").to_pylist(), group.column("data").to_pylist()))
        about = next(unpack_rows(data, KNOWN) for shard, data in rows if shard < 0)
        score = np.zeros(len(about))
        for shard, data in sorted(rows):  # in one order, so that each run gives the same sums
            if shard >= 0:
                sums = unpack_rows(data, 2, 1)
                score[sums[:, 0].astype(np.int64)] += (sums[:, 1] << DROPPED).view(float)
        has_id, doc, n, known = about[:, :4].astype(np.int64).T
        return pa.table({
            "doc_id": pa.array(doc, mask=has_id == 0), "n_tokens": n, "n_known": known,
            "train_tokens": np.full(len(n), model["total"]), "base_score": np.ascontiguousarray(about[:, 4]).view(float),
            "score": score, "perplexity": 10 ** (-score / n)})
    return run


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Score every whole ``text``: one row for each row of ``docs``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` and
    ``perplexity``. An empty or null text has one token, its end.
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(
        ask(model), ASKED).groupBy("shard").applyInArrow(answer(model), ASKED).groupBy("chunk").applyInArrow(
        add_up(model), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
                       "perplexity double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Train on all documents but those held out, then score all."""
    model = train(spark, docs.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).withColumn("held_out", held_out(F.col("doc_id")))

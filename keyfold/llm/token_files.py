"""Token-id files: independent zstandard frames with a seek table.

A file holds the token ids of consecutive documents. Each frame has whole
documents and can be decompressed alone. The last data frame is an index (first
document and frame size); a skippable frame at the end has each frame's sizes
and checksum, in the public seekable zstandard layout. So ``read_documents``
decompresses only the frames that hold the documents asked for.

Files are written by the tasks that encode the text, under names of their own,
and a manifest table written by Spark lists those of successful tasks. A lost
executor therefore leaves at most an unlisted file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.words import cut_after_letters, ranges, slices, word_spans
from keyfold.session import run_dir

SKIPPABLE_MAGIC, SEEKABLE_MAGIC, CHECKSUM_FLAG = 0x184D2A5E, 0x8F92EAB1, 0x80
FRAME_TOKENS = 1 << 18
MANIFEST = "file string, part int, documents long, tokens long"


class WordEncoder:
    """A tokenizers-library file with a bounded memory of words already encoded.

    For tokenizers that join neither text across white space nor letters with
    the marks after them: each distinct word is encoded once, and a text's ids
    are those of its words in a row.
    """

    MOST_WORDS = 1_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row and each text's offsets in them."""
        words = cut_after_letters(word_spans(texts))
        hashes, first, index = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.slots) > self.MOST_WORDS:
            self._forget()
        slot = np.fromiter(map(self.slots.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(slot < 0)
        if len(new):
            raw = words.data.tobytes()
            found = self.tokenizer.encode_batch_fast(
                [raw[i:j].decode() for i, j in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())],
                add_special_tokens=False)
            ids = [e.ids for e in found]
            slot[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip(hashes[new].tolist(), slot[new].tolist()))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])])
        counts = np.diff(self.ends)[slot][index]
        return (self.ids[ranges(self.ends[slot][index], counts)],
                np.concatenate([[0], np.cumsum(counts)])[words.doc])


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder, kept by each Python worker."""
    return WordEncoder(path)


class TokenFileWriter:
    """Writes documents in order; ``close`` adds the index and the seek table."""

    def __init__(self, out):
        self.out, self.frames, self.index = out, [], []
        self.docs: list[int] = []
        self.ids: list[np.ndarray] = []
        self.waiting = self.documents = self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.ids.append(ids)
        self.waiting += len(ids)
        self.documents += 1
        self.tokens += len(ids)
        if self.waiting >= FRAME_TOKENS:
            self._flush()

    def _flush(self) -> None:
        if self.docs:
            self.index.append((self.docs[0], self.docs[-1], len(self.docs)))
            self._frame(struct.pack("<q", len(self.docs)) + np.array(self.docs, "<i8").tobytes()
                        + np.array([len(x) for x in self.ids], "<i8").tobytes()
                        + np.concatenate(self.ids).astype("<u4").tobytes())
            self.docs, self.ids, self.waiting = [], [], 0

    def _frame(self, data: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        self._flush()
        self._frame(np.array(self.index, "<i8").tobytes())
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Reads a token-id file from a seekable binary stream."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError("no seek table at the end of the file")
        stream.seek(end - 9 - 12 * count)
        self.frames = np.frombuffer(stream.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.index = np.frombuffer(self._frame(count - 1), "<i8").reshape(-1, 3)

    def _frame(self, k: int) -> bytes:
        self.stream.seek(int(self.at[k]))
        size, length, checksum = (int(x) for x in self.frames[k])
        data = zstandard.ZstdDecompressor().decompress(self.stream.read(size), max_output_size=length)
        if len(data) != length or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def frame_documents(self, k: int) -> Iterator[tuple[int, np.ndarray]]:
        data = self._frame(k)
        n = struct.unpack_from("<q", data)[0]
        docs, lengths = np.frombuffer(data, "<i8", 2 * n, 8).reshape(2, n)
        ends = np.cumsum(lengths)
        ids = np.frombuffer(data, "<u4", offset=8 + 16 * n)
        return ((int(d), ids[j - m:j]) for d, m, j in zip(docs, lengths, ends))

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self.index)):
            yield from self.frame_documents(k)

    def read_documents(self, wanted: list[int]) -> dict[int, np.ndarray]:
        """The ids of the wanted documents that the file has."""
        wanted = np.unique(wanted)
        frames = [k for k, (a, b, _) in enumerate(self.index)
                  if np.searchsorted(wanted, a) < np.searchsorted(wanted, b, "right")]
        return {d: ids for k in frames for d, ids in self.frame_documents(k) if d in wanted}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder on any store that pyarrow reaches."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``text`` and write token-id files in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` (long, not null) and ``text`` (null: empty); each
    document gets ``end_id`` after its ids. Rows with equal ids are all written,
    side by side. Data goes to ``folder``, which must be new and shared by the
    executors. Returns the manifest: ``file, part, documents, tokens``, where
    files in order of ``part`` continue each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = store = None
        for batch in slices(batches):
            if writer is None:
                store, path = open_store(f"{folder}/data")
                store.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.tokens.zst"
                part = batch.column("part")[0].as_py()
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                writer = TokenFileWriter(out)
            ids, offsets = word_encoder(vocabulary).encode(batch.column("text"))
            for doc, i, j in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
                writer.add(doc, np.append(ids[i:j], np.uint32(end_id)))
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/data/{name}"]), pa.array([part], pa.int32()),
                 pa.array([writer.documents]), pa.array([writer.tokens])],
                names=["file", "part", "documents", "tokens"])

    docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) as text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()).mapInArrow(
        run, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def token_file_digests(manifest: DataFrame) -> DataFrame:
    """Read token-id files back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before. A task reads one file,
    frame by frame.
    """
    # running totals within a thousand files, and of the thousands
    files = manifest.selectExpr("file", "part", "tokens", "part div 1000 as thousand")
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    thousands = files.groupBy("thousand").agg(F.sum("tokens").alias("tokens")).select(
        "thousand", earlier(Window.orderBy("thousand")).alias("base"))
    before = files.withColumn("inside", earlier(Window.partitionBy("thousand").orderBy("part"))).join(
        thousands, "thousand").selectExpr("file", "base + inside as start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = open_store(uri)
                with store.open_input_file(path) as stream:
                    file = TokenFile(stream)
                    for k in range(len(file.index)):
                        docs = list(file.frame_documents(k))
                        sizes = np.array([len(ids) for _, ids in docs], np.int64)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([d for d, _ in docs], pa.int64()), pa.array(start + np.cumsum(sizes) - sizes),
                            pa.array(sizes), pa.array([zlib.crc32(ids) for _, ids in docs], pa.int64()),
                        ], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(sizes.sum())
    spread = max(1, manifest.count())
    return before.repartition(spread, "file").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Write the documents as token-id files in the shared folder and read them back."""
    return token_file_digests(write_token_files(docs, vocabulary, end_id, run_dir(spark, "token-files")))

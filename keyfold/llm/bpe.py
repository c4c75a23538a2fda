"""Exact byte-level BPE encoding by dynamic programming over prefixes.

Greedy merging leaves one encoding for every prefix of a piece of text, and the
encodings of neighbouring prefixes agree but for their last tokens. So it is
enough to store each prefix's last token: of the vocabulary tokens that end
there (an automaton finds them, longest first) it is the one that the last
token before it tolerates, that is, no merge would join across the border.
Following the stored tokens back from the end gives the ids. Every step runs
on all distinct pieces of a batch at once in numpy; the few very long pieces,
such as unbroken runs of letters, are encoded one by one.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keyfold.llm.words import Spans, ranges, slices, text_buffer

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: Endings that stay with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NEVER = np.int64(1) << 40
#: Pieces of more bytes are encoded one by one.
LONG_PIECE = 512
#: Answers about pairs of tokens that a worker remembers for them.
REMEMBERED = 1 << 20


@lru_cache(1)
def char_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            classes[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    return classes


def pieces(texts: pa.Array, special: bytes | None = None) -> Spans:
    """Cut texts into the pieces within which bytes may merge.

    A piece is a contraction's ending with its apostrophe, or a run of letters,
    of numbers or of other marks with one blank before it, or white space but
    for the last character before a word. ``special`` is a piece of its own.
    """
    data, offsets = text_buffer(texts)
    if not len(data):
        return Spans(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    points = np.frombuffer(bytes(data).decode().encode("utf-32-le"), np.uint32)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters begin
    kind = char_classes()[points]
    whole = np.zeros(len(points) + 1, bool)  # borders of documents and special tokens
    whole[np.searchsorted(at, offsets)] = True
    inner = []
    if special:
        raw, found = bytes(data), -1
        while (found := raw.find(special, found + 1 if found < 0 else found + len(special))) >= 0:
            i, j = np.searchsorted(at, [found, found + len(special)])
            if not whole[i + 1:j].any():
                whole[[i, j]] = True
                inner.append((i, j))
    cut = whole.copy()
    cut[1:-1] |= kind[1:] != kind[:-1]
    # white space before a word gives up its last character, which joins the word if it is a blank
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~whole[1:-1])
    cut[last] = True
    cut[last[points[last] == 32] + 1] = False
    # contractions, where the apostrophe begins a piece
    quote = np.flatnonzero((points[:-1] == 39) & (kind[1:] == LETTER) & cut[:-2] & ~whole[1:-1])
    for ending in CONTRACTIONS:
        n = len(ending)
        q = quote[quote + n < len(points)]
        hit = np.all([points[q + 1 + k] == ord(c) for k, c in enumerate(ending)], axis=0)
        hit &= ~np.any([whole[q + 1 + k] for k in range(n)], axis=0)
        q = q[hit]
        cut[q + 1] = False
        cut[q + 1 + n] = True
    for i, j in inner:
        cut[i + 1:j] = False
    edges = at[np.flatnonzero(cut)]
    return Spans(data, edges[:-1], edges[1:], np.searchsorted(edges, offsets))


class Encoder:
    """A byte-level BPE vocabulary prepared for encoding whole batches."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if len(added) > 1:
            raise ValueError("one special token is supported")
        self.special = next(iter(added), "").encode() or None
        self.special_id = next(iter(added.values()), -1)
        self.size = max([*vocab.values(), *added.values()]) + 1
        tokens = [b""] * self.size
        for token, i in vocab.items():
            if token not in added:
                tokens[i] = as_bytes(token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges])
        right = np.array([vocab[b] for _, b in merges])
        made = np.array([vocab[a + b] for a, b in merges])
        keys = left * self.size + right
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[order], order
        #: When each token is made, and of what; single bytes are there from the start.
        self.rank = np.full(self.size, -1, np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.rank[made[::-1]] = np.arange(len(merges))[::-1]
        self.left[made[::-1]], self.right[made[::-1]] = left[::-1], right[::-1]
        self._automaton(tokens)
        if self.special:
            tokens[self.special_id] = self.special
        self.length = np.array([len(t) for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offset = np.concatenate([[0], np.cumsum(self.length)])
        self.pair_stays = lru_cache(REMEMBERED)(self._pair_stays)

    def _automaton(self, tokens: list[bytes]) -> None:
        """States are prefixes of tokens; each knows the longest token that ends it, and the next shorter one."""
        state = {b"": 0}
        for t in tokens:
            for k in range(1, len(t) + 1):
                state.setdefault(t[:k], len(state))
        names = sorted(state, key=len)
        state = {name: i for i, name in enumerate(names)}
        self.goto = np.zeros((len(names), 256), np.int32)
        fail = np.zeros(len(names), np.int64)
        #: Longest token at each state's end.
        self.ends = np.full(len(names), -1, np.int64)
        #: For each token, the next shorter token that ends it.
        self.shorter = np.full(self.size, -1, np.int64)
        token_at = {t: i for i, t in enumerate(tokens) if t}
        children: list[list[int]] = [[] for _ in names]
        for i, name in enumerate(names[1:], 1):
            children[state[name[:-1]]].append(i)
        for i, name in enumerate(names):
            if i:
                own, below = token_at.get(name, -1), self.ends[fail[i]]
                self.ends[i] = own if own >= 0 else below
                if own >= 0:
                    self.shorter[own] = below
                self.goto[i] = self.goto[fail[i]]
            for child in children[i]:
                byte = names[child][-1]
                fail[child] = self.goto[i, byte]
                self.goto[i, byte] = child

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == key, self.merge_ranks[at], NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether text of token a then token b is encoded as just these two.

        Runs the merges backwards: at each moment one part of ``a`` and one of
        ``b`` touch, and they must not merge before they grow.
        """
        apart = np.ones(len(a), bool)
        live = np.arange(len(a))
        a_grows, b_grows = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            rank = self._merge_rank(a, b)
            # of equal merges the leftmost comes first: within a before the border, and the border before b
            joined = (rank < a_grows) & (rank <= b_grows) & (rank < NEVER)
            apart[live[joined]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~joined & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb, a_grows, b_grows = (x[go] for x in (live, a, b, ra, rb, a_grows, b_grows))
            undo_b = rb >= ra  # b's equal merge is the later one
            a_grows, b_grows = np.where(undo_b, a_grows, ra), np.where(undo_b, rb, b_grows)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return apart

    @cached_property
    def tables(self) -> tuple[dict, list, list, list, list, list]:
        """Merge ranks by pair, and each token's rank, left part, right part, length and next shorter token."""
        ranks = dict(zip(self.merge_keys.tolist(), self.merge_ranks.tolist()))
        return ranks, *(x.tolist() for x in (self.rank, self.left, self.right, self.length, self.shorter))

    def _pair_stays(self, a: int, b: int) -> bool:
        """``stay_apart`` for one pair."""
        ranks, made, left, right, *_ = self.tables
        never = int(NEVER)
        a_grows = b_grows = never
        while True:
            rank = ranks.get(a * self.size + b, never)
            if rank < a_grows and rank <= b_grows and rank < never:
                return False
            ra, rb = made[a], made[b]
            if ra < 0 and rb < 0:
                return True
            if rb >= ra:
                b, b_grows = left[b], rb
            else:
                a, a_grows = right[a], ra

    def encode_long(self, piece: bytes) -> np.ndarray:
        """Ids of one piece, in time that grows with its length alone."""
        *_, length, shorter = self.tables
        goto, ends, stays = memoryview(self.goto), memoryview(self.ends), self.pair_stays
        last, state = array("i"), 0
        for k, byte in enumerate(piece):
            state = goto[state, byte]
            token = ends[state]
            while (before := k - length[token]) >= 0 and not stays(last[before], token):
                token = shorter[token]
            last.append(token)
        ids, at = array("I"), len(piece) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length[last[at]]
        return np.frombuffer(ids, np.uint32)[::-1]

    def encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has."""
        long = np.flatnonzero(end - start > LONG_PIECE)
        flat, counts = self.encode_short(data, start, np.where(end - start > LONG_PIECE, start, end))
        if len(long):
            found = [self.encode_long(data[start[i]:end[i]].tobytes()) for i in long]
            parts = np.split(flat, (np.cumsum(counts) - counts)[long])
            flat = np.concatenate([parts[0], *(x for pair in zip(found, parts[1:]) for x in pair)])
            counts[long] = [len(ids) for ids in found]
        return flat, counts

    def encode_short(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``encode_pieces``, byte by byte for all pieces at once."""
        length = end - start
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        base = np.concatenate([[0], np.cumsum(length)])
        last = np.full(base[-1], -1, np.int32)  # last[base[i] + k]: last token of piece i's first k + 1 bytes
        state = np.zeros(len(start), np.int32)
        for k in range(int(length[0]) if len(length) else 0):
            n = np.searchsorted(-length, -k, "left")  # pieces longer than k
            state = self.goto[state[:n], data[start[:n] + k]]
            todo, token = np.arange(n), self.ends[state]
            while len(todo):
                before = k - self.length[token]
                ok = before < 0
                inner = np.flatnonzero(~ok)
                previous = last[base[todo[inner]] + before[inner]]
                ok[inner] = self._pairs(previous, token[inner])
                last[base[todo[ok]] + k] = token[ok]
                todo, token = todo[~ok], self.shorter[token[~ok]]
        # back from the end of each piece
        counts, ids, at = np.zeros(len(start), np.int64), [], length - 1
        live = np.flatnonzero(at >= 0)
        while len(live):
            token = last[base[live] + at[live]]
            ids.append((live, token))
            counts[live] += 1
            at[live] -= self.length[token]
            live = live[at[live] >= 0]
        ends = np.cumsum(counts)
        flat = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
        for k, (who, token) in enumerate(ids):
            flat[ends[who] - 1 - k] = token
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return flat[ranges((ends - counts)[back], counts[back])], counts[back]

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys, index = np.unique(a.astype(np.int64) * self.size + b, return_inverse=True)
        return self.stay_apart(keys // self.size, keys % self.size)[index]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and each text's offsets in them."""
        cut = pieces(texts, self.special)
        hashes = cut.hashes()
        _, first, index = np.unique(hashes, return_index=True, return_inverse=True)
        special = np.zeros(len(first), bool)
        if self.special and len(first):
            special = (cut.end - cut.start)[first] == len(self.special)
            special[special] = [bytes(cut.data[cut.start[i]:cut.end[i]]) == self.special for i in first[special]]
        ids, counts = self.encode_pieces(cut.data, cut.start[first], cut.end[first])
        if special.any():
            at = (np.cumsum(counts) - counts)[special]
            keep = np.ones(len(ids), bool)
            keep[ranges(at + 1, counts[special] - 1)] = False
            ids[at], counts[special] = self.special_id, 1
            ids = ids[keep]
        begin = np.cumsum(counts) - counts
        per_piece = counts[index]
        return ids[ranges(begin[index], per_piece)], np.concatenate([[0], np.cumsum(per_piece)])[cut.doc]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Each row's text as UTF-8; bytes that are no text become U+FFFD."""
        flat = self.bytes[ranges(self.offset[ids], self.length[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.length[ids])])[offsets]
        return [flat[i:j].decode("utf-8", "replace").encode() for i, j in zip(ends, ends[1:])]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The vocabulary, prepared once in each Python worker."""
    return Encoder(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``text`` with the byte-level BPE file ``vocabulary``; null is empty.

    Adds ``token_ids`` (array of int) to ``doc_id``. The file must exist on every
    worker, as installed tokenizers do. Each input row gives one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = encoder(vocabulary).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))], names=["doc_id", "token_ids"])
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(run, "doc_id long, token_ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each document, decode the ids again, and return digests of both.

    Columns: ``doc_id, n_tokens, ids_sha256`` (ids as little-endian 32-bit
    integers) and ``decoded_sha256`` (the decoded text in UTF-8).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bpe = encoder(vocabulary)
            ids, offsets = bpe.encode(batch.column("text"))
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(raw[4 * i:4 * j]).hexdigest() for i, j in zip(offsets, offsets[1:])]),
                pa.array([hashlib.sha256(t).hexdigest() for t in bpe.decode(ids, offsets)]),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Personal data: fixed patterns, and a character-level BiLSTM-CRF for the rest.

The patterns find well-formed addresses and numbers. The tagger, trained in
numpy on labelled spans, adds those that miss a part of the pattern. It reads
overlapping windows; each character takes its tag from the window whose middle
holds it, so spans come out whole wherever windows end. All kinds of span hold a
digit or ``@``, so windows far from any are known to be empty and are skipped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
#: The lookbehinds keep long runs linear: if a run's first character begins no match, none of it does.
PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NEXT_EMAIL = re.compile(EMAIL)
SIGNS = re.compile(r"[0-9@]")
WINDOW, STEP = 64, 32
HIDDEN, EMBEDDING, SYMBOLS = 16, 12, 129
#: Documents from which training windows are taken, at most.
TRAINING_DOCUMENTS = 1000
#: Shortest span that the tagger may add.
SHORTEST = 7


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x.lstrip("0")[:4] or 0) <= 255 for x in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def matches(kind: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches that don't overlap."""
    end = 0
    while m := kind == "email" and end and NEXT_EMAIL.match(text, end) or PATTERNS[kind].search(text, end):
        yield m
        end = m.end()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all well-formed spans, by kind, then start."""
    spans: list[tuple[int, int, int]] = []
    if not SIGNS.search(text):
        return spans
    for k, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        spans += [(k, *m.span()) for m in matches(kind, text) if valid(kind, m[0])]
    return spans


def symbols(text: str) -> np.ndarray:
    """Characters as small numbers: ASCII as it is, all others as one; 0 pads."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, 128).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """BiLSTM with a CRF on top; tag 0 is no span, others a kind's first or later characters."""

    TAGS = 1 + 2 * len(KINDS)

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        small = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        self.p = {"embedding": small(SYMBOLS, EMBEDDING), "out": small(2 * HIDDEN, self.TAGS),
                  "bias": np.zeros(self.TAGS, np.float32), "next": small(self.TAGS, self.TAGS)}
        for way in "fb":
            self.p[f"w{way}"] = small(EMBEDDING + HIDDEN, 4 * HIDDEN)
            self.p[f"c{way}"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def _lstm(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states for (time, batch, embedding); ``keep`` collects what training needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            joined = np.concatenate([x[t], h], axis=1)
            z = joined @ self.p[f"w{way}"] + self.p[f"c{way}"]
            i, f, o = np.split(sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, c = c, f * c + i * g
            top = np.tanh(c)
            h = out[t] = o * top
            if keep is not None:
                keep.append((t, joined, i, f, o, g, before, top))
        return out

    def _scores(self, chars: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A score for each tag: (time, batch, tag)."""
        x = self.p["embedding"][chars.T]
        steps = {way: [] if keep is not None else None for way in "fb"}
        h = np.concatenate([self._lstm(x, way, steps[way]) for way in "fb"], axis=2)
        if keep is not None:
            keep |= steps | {"h": h}
        return h @ self.p["out"] + self.p["bias"]

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tags for (batch, time) symbols."""
        scores = self._scores(chars)
        best, back = scores[0], []
        for s in scores[1:]:
            ways = best[:, :, None] + self.p["next"]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + s
        tags = [best.argmax(axis=1)]
        for b in reversed(back):
            tags.append(b[np.arange(len(b)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        keep: dict = {}
        s, move, n = self._scores(chars, keep), self.p["next"], len(chars)
        add = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
        ahead, behind = [s[0]], [np.zeros_like(s[0])]
        for t in range(1, len(s)):
            ahead.append(add(ahead[-1][:, :, None] + move, 1) + s[t])
            behind.append(add((behind[-1] + s[-t])[:, None, :] + move, 2))
        behind.reverse()
        total = add(ahead[-1], 1)
        ds = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        rows = np.arange(n)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(len(s)):
            ds[t, rows, tags[:, t]] -= 1
            if t:
                g["next"] += np.exp(ahead[t - 1][:, :, None] + move + (s[t] + behind[t])[:, None, :]
                                    - total[:, None, None]).sum(axis=0)
                np.add.at(g["next"], (tags[:, t - 1], tags[:, t]), -1)
        g["out"] = np.einsum("tbh,tbk->hk", keep["h"], ds)
        g["bias"] = ds.sum(axis=(0, 1))
        dh = ds @ self.p["out"].T
        for k, way in enumerate("fb"):
            later, dc = np.zeros((2, n, HIDDEN), np.float32)
            for t, joined, i, f, o, gate, before, top in reversed(keep[way]):
                d = dh[t, :, k * HIDDEN:(k + 1) * HIDDEN] + later
                dc = dc + d * o * (1 - top ** 2)
                dz = np.concatenate([dc * gate * i * (1 - i), dc * before * f * (1 - f), d * top * o * (1 - o),
                                     dc * i * (1 - gate ** 2)], axis=1)
                g[f"w{way}"] += joined.T @ dz
                g[f"c{way}"] += dz.sum(axis=0)
                back = dz @ self.p[f"w{way}"].T
                np.add.at(g["embedding"], chars[:, t], back[:, :EMBEDDING])
                later, dc = back[:, EMBEDDING:], dc * f
        return {k: v / n for k, v in g.items()}

    def train(self, chars: np.ndarray, tags: np.ndarray, rounds: int = 500, batch: int = 64) -> Tagger:
        """Fit with Adam; examples are drawn in a fixed random order."""
        random = np.random.default_rng(3)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(x) for k, x in self.p.items()}
        for step in range(1, rounds + 1 if len(chars) else 1):
            pick = random.integers(0, len(chars), batch)
            for k, g in self._gradients(chars[pick], tags[pick]).items():
                g = np.clip(g, -1, 1)
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                self.p[k] -= (0.02 * m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self


def tag_text(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def windows(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows near a digit or ``@``, padded at the text's ends, and where their middles begin."""
    sign = np.flatnonzero(((chars >= 48) & (chars <= 57)) | (chars == 64))
    middle = np.unique(np.concatenate([sign // STEP + k for k in (-1, 0, 1)])) * STEP
    middle = middle[(middle >= 0) & (middle < len(chars))]
    margin = (WINDOW - STEP) // 2
    padded = np.concatenate([np.zeros(margin, np.int64), chars, np.zeros(WINDOW, np.int64)])
    return padded[middle[:, None] + np.arange(WINDOW)], middle


def tagged_spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of each run of one kind's tags."""
    kind = (tags + 1) // 2
    new = np.concatenate([[True], (kind[1:] != kind[:-1]) | ((tags[1:] % 2 == 1) & (tags[1:] > 0))]) if len(tags) else []
    start = np.flatnonzero(new)
    return [(int(kind[i]) - 1, int(i), int(j)) for i, j in zip(start, np.append(start, len(tags))[1:]) if kind[i]]


def labelled_spans(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Texts with their spans, from at most ``most`` documents that have any.

    The patterns give the labels. Half the phone numbers then lose their country
    code, and the labels move with the text: so the tagger learns the forms that
    the patterns miss.
    """
    some = docs.filter("text rlike '[0-9]{3}|@'").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    near = docs.join(F.broadcast(some), "doc_id", "left_semi").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in batch.column("text").to_pylist():
                for _, start, end in pattern_spans(text):
                    parts.append(text[max(0, start - 100):end + 100])
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], names=["text"])
    examples = []
    for k, row in enumerate(near.mapInArrow(run, "text string").orderBy(F.xxhash64("text"), "text").limit(4 * most).collect()):
        text, spans = row.text, pattern_spans(row.text)
        phone = next((x for x in spans if x[0] == 3), None)
        code = re.match(r"\+[0-9]+[ (.-]+", text[phone[1]:phone[2]]) if phone and k % 2 else None
        if code:
            cut, n = phone[1], code.end() - (code[0][-1] == "(")
            text = text[:cut] + text[cut + n:]
            move = lambda x: x - n if x > cut else x
            spans = [(kind, move(i), move(j)) for kind, i, j in spans]
        examples.append((text, spans))
    return examples


def trained_tagger(examples: list[tuple[str, list[tuple[int, int, int]]]]) -> Tagger:
    """Train on texts with labelled spans."""
    chars, tags = [], []
    margin = (WINDOW - STEP) // 2
    for text, spans in examples:
        found, middle = windows(symbols(text))
        padded = np.concatenate([np.zeros(margin, np.int64), tag_text(len(text), spans), np.zeros(WINDOW, np.int64)])
        chars.append(found)
        tags.append(padded[middle[:, None] + np.arange(WINDOW)])
    if not chars:
        return Tagger()
    return Tagger().train(np.concatenate(chars), np.concatenate(tags))


def added_spans(tagger: Tagger, texts: list[str], known: list[list[tuple[int, int, int]]]) -> list[list]:
    """Spans that the tagger finds apart from the known ones."""
    chars = [symbols(t) if SIGNS.search(t) else np.zeros(0, np.int64) for t in texts]
    found = [windows(c) for c in chars]
    every = np.concatenate([w for w, _ in found] or [np.zeros((0, WINDOW), np.int64)])
    decoded = [tagger.decode(every[i:i + 4096]) for i in range(0, len(every), 4096)]
    decoded = np.concatenate(decoded) if decoded else every
    margin, at, out = (WINDOW - STEP) // 2, 0, []
    for text, c, (_, middle), spans in zip(texts, chars, found, known):
        tags = np.zeros(len(c) + STEP, np.int64)
        tags[middle[:, None] + np.arange(STEP)] = decoded[at:at + len(middle), margin:margin + STEP]
        at += len(middle)
        taken = np.zeros(len(c) + 1, bool)
        for _, i, j in spans:
            taken[i:j] = True
        out.append([(k, i, j) for k, i, j in tagged_spans(tags[:len(c)])
                    if j - i >= SHORTEST and not taken[i:j].any() and plausible(k, text, i, j)])
    return out


def plausible(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a tagged span has what its kind can't do without, and no part cut off."""
    part = text[start:end]
    if text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return False
    if KINDS[kind] == "email":
        return "@" in part
    if KINDS[kind] == "ip":
        return bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", part)) and valid("ip", part)
    if KINDS[kind] == "card":
        return valid("card", part)
    return 7 <= len(re.sub("[^0-9]", "", part)) <= 15 and bool(re.fullmatch(r"[0-9 ().+/-]+", part))


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Find personal data in every whole ``text`` (null: empty), a row for each row.

    Returns ``doc_id``, the patterns' counts ``n_email, n_ip, n_card, n_phone``,
    ``base_sha256`` (digest of their spans) and ``spans`` with the tagger's added:
    ``kind:start:end`` in characters, by kind, then start, joined by commas.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)  # some ten thousand numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: ",".join(f"{KINDS[k]}:{i}:{j}" for k, i, j in sorted(spans))
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = [pattern_spans(t) for t in texts]
            added = added_spans(model.value, texts, known)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                *[pa.array([sum(x[0] == k for x in spans) for spans in known], pa.int64()) for k in range(len(KINDS))],
                pa.array([hashlib.sha256(named(spans).encode()).hexdigest() for spans in known]),
                pa.array([named(a + b) for a, b in zip(known, added)])],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Train a tagger on labelled spans of these documents, then search them all."""
    return personal_data(docs, trained_tagger(labelled_spans(docs)))

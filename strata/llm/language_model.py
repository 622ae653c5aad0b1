"""Language-model scores from an n-gram automaton with weighted failure arcs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import saved

CHUNK_BYTES = 12 * 1024 * 1024  # text that one task counts and scores at a time
WORDS, PAIRS = 1, 2
END = b""  # closes every text; no word is empty
_START = np.uint64(0x9E3779B97F4A7C15)  # stands for the word before the first
_MIX = np.uint64(0xD6E8FEB86659FD93)


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte: the high bytes are mostly zero, which a shuffle compresses."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class Chunk:
    """Tokens of some texts, with the sorted hashes of their different words and word pairs."""

    def __init__(self, texts: list[bytes | None]):
        numbers: dict[bytes, int] = {}
        tokens: list[int] = []
        self.lengths = []
        for text in texts:
            words = [*(text or b"").lower().split(), END]
            tokens += [numbers.setdefault(w, len(numbers)) for w in words]
            self.lengths.append(len(words))
        hashes = np.fromiter(map(xxh64_intdigest, numbers), dtype=np.uint64, count=len(numbers))
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.word = place[np.array(tokens, dtype=np.int64)]
        self.starts = np.cumsum([0, *self.lengths[:-1]])
        self.before = np.r_[0, self.word[:-1] + 1]  # 0: nothing comes before
        self.before[self.starts] = 0
        words = hashes[order]
        both, pair = np.unique(self.before * (len(words) + 1) + self.word, return_inverse=True)
        left, right = np.divmod(both, len(words) + 1)
        mixed = np.r_[_START, words][left] * _MIX
        mixed = ((mixed ^ (mixed >> np.uint64(31))) + words[right]) * _MIX
        order = np.argsort(mixed)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pair = place[pair]
        self.keys = {WORDS: words, PAIRS: mixed[order]}

    def counts(self, kind: int, counted: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts marked in ``counted``."""
        at = self.word if kind == WORDS else self.pair
        return np.bincount(at[np.repeat(counted, self.lengths)], minlength=len(self.keys[kind]))


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys start and end; buckets are equal ranges of hashes."""
    return np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))


@dataclass(frozen=True)
class Totals:
    """Tokens, different tokens, tokens seen once, and texts of the training part."""

    tokens: int
    vocabulary: int
    once: int
    texts: int


def score_chunk(chunk: Chunk, words: np.ndarray, pairs: np.ndarray, totals: Totals, backoff: float) -> dict[str, np.ndarray]:
    """Walk the automaton over each text from left to right and add up log10 probabilities.

    Each word seen in training is a state. From the state of the last word, a
    pair seen in training is an arc to the next word's state. Where there is no
    such arc, the failure arc leads to the state without context, at the cost
    of ``backoff / (count + backoff)``, and the word is read from there. An
    arc's probability mixes the pair's count with the word's own probability by
    the same weight, so the probabilities of all next words sum to one.
    Words are discounted by the share of words seen once, which is what new
    words get together.
    """
    count = words[chunk.word].astype(float)
    base = np.log10((count + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1)))
    if totals.tokens:
        discount = min(0.9, max(totals.once, 1) / totals.vocabulary)
        alone = np.where(count > 0, count - discount, discount * totals.vocabulary) / totals.tokens
    else:
        alone = np.ones(len(count))
    state = np.r_[float(totals.texts), words][chunk.before]
    fail = backoff / (state + backoff)
    arc = pairs[chunk.pair] / (state + backoff)
    steps = np.where(arc > 0, np.log10(arc + fail * alone), np.log10(fail) + np.log10(alone))
    sums = {"n_known": (count > 0).astype(np.int64), "base_score": base, "score": steps}
    return {k: np.add.reduceat(v, chunk.starts) for k, v in sums.items()}


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_col: str = "train", backoff: float = 200.0) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts marked for training.

    Tokens are the words, with A-Z in lower case, and one end token. Returns one
    row per input row: ``id_col, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (single words, add-one-half smoothing) and
    ``score`` (the automaton's). Null and empty texts have the end token alone. A
    null mark counts as not for training; with no training texts every token
    has probability one. Other columns are ignored.

    Counts cover all texts and grow with them, so the model is never in one
    place. Texts are dealt into chunks. Each chunk lists its different words
    and pairs with their counts; the lists are dealt by ranges of hashes, added
    up there, and the totals go back to the chunks that asked. So a chunk gets
    exactly the states and arcs that its texts can reach, and a frequent word
    costs one entry per chunk, not one per use.
    """
    own = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{text_col}`").cast("binary").alias("text"),
        F.coalesce(F.col(f"`{train_col}`"), F.lit(False)).alias("train"),
    )
    size, texts = own.agg(F.sum(F.length("text") + 8), F.count_if("train")).first()
    n = max(1, math.ceil((size or 0) / CHUNK_BYTES))
    dealt = own.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        chunk = Chunk(table.column("text").to_pylist())
        train = table.column("train").to_numpy()
        rows = []
        for kind, keys in chunk.keys.items():
            counts, edges = chunk.counts(kind, train).astype(np.int32), _bucket_edges(keys, n)
            rows += [
                {"bucket": b, "chunk": table.column("chunk")[0].as_py(), "kind": kind, "keys": pack(keys[i:j]), "counts": counts[i:j]}
                for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i
            ]
        return pa.Table.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.list_(pa.int32()))]))

    def add_up(table: pa.Table) -> pa.Table:
        rows, bucket = [], table.column("bucket")[0].as_py()
        for kind in (WORDS, PAIRS):
            own = table.filter(pa.compute.equal(table.column("kind"), kind)) if table.num_rows else table
            if not own.num_rows:
                continue
            keys = [unpack(k) for k in own.column("keys").to_pylist()]
            _, at = np.unique(np.concatenate(keys), return_inverse=True)
            counts = own.column("counts").combine_chunks().flatten().to_numpy()
            total = np.bincount(at, counts).astype(np.int64)
            parts = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
            rows += [{"chunk": c, "bucket": bucket, "kind": kind, "totals": p} for c, p in zip(own.column("chunk").to_pylist(), parts)]
            if kind == WORDS:
                rows[-1] |= {"tokens": int(total.sum()), "vocabulary": int((total > 0).sum()), "once": int((total == 1).sum())}
        fields = [("chunk", pa.int32()), ("bucket", pa.int32()), ("kind", pa.int32()), ("totals", pa.list_(pa.int64())), ("tokens", pa.int64()), ("vocabulary", pa.int64()), ("once", pa.int64())]
        return pa.Table.from_pylist(rows, schema=pa.schema(fields))

    listed = dealt.groupBy("chunk").applyInArrow(count, "bucket int, chunk int, kind int, keys binary, counts array<int>")
    answers = listed.groupBy("bucket").applyInArrow(
        add_up, "chunk int, bucket int, kind int, totals array<long>, tokens long, vocabulary long, once long"
    )
    answers = saved(answers, "ngram-totals")
    sums = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "vocabulary", "once"))).first()
    totals = Totals(*sums, texts)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(docs.column("text").to_pylist())
        answers = answers.sort_by("bucket")
        found = {
            kind: answers.filter(pa.compute.equal(answers.column("kind"), kind)).column("totals").combine_chunks().flatten().to_numpy()
            for kind in (WORDS, PAIRS)
        }
        sums = score_chunk(chunk, found[WORDS], found[PAIRS], totals, backoff)
        out = {"id": docs.column("id"), "n_tokens": pa.array(chunk.lengths, pa.int64())} | {k: pa.array(v) for k, v in sums.items()}
        return pa.table(out)

    kind = dealt.schema["id"].dataType.simpleString()
    both = dealt.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "kind", "totals").groupBy("chunk"))
    scored = both.applyInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")

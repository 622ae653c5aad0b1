"""Benchmark passages in documents, found with spaced seeds."""

from __future__ import annotations

import math
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import map_texts, saved

# Each mask compares the words marked 1 and ignores those marked 0.
MASKS = ("11011011", "111010111", "1100110011")
MASKED_WORDS = 13  # from this length on, the masks find every stretch with up to a fifth of its words changed
BLOCK_BYTES = 8 * 1024 * 1024  # benchmark text that is compared at a time

_PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode())
_FACTORS = np.random.default_rng(7).integers(1, 2**63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, case and ASCII punctuation aside."""
    words = text.translate(_PLAIN).split()
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the compared words at every place where the mask fits; empty for shorter texts."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for i, used in enumerate(mask):
        if used == "1" and n > 0:
            out += words[i : i + n] * _FACTORS[i]
    return out ^ (out >> np.uint64(29))


class BenchmarkIndex:
    """Spaced-seed hashes of a block of benchmark texts, and their words for the check that follows."""

    def __init__(self, items: list[tuple], min_words: int, min_match: float):
        self.ids = [i for i, _ in items]
        self.words = [word_hashes(t or b"") for _, t in items]
        self.min_words, self.min_match = min_words, min_match
        runs = [self._unchanged_run(len(w)) for w in self.words]
        self.tables = [(mask, self._table(mask, self.words)) for mask in MASKS]
        for n in sorted(set(runs) - {0}):
            self.tables.append(("1" * n, self._table("1" * n, [w if r == n else w[:0] for w, r in zip(self.words, runs)])))

    def _unchanged_run(self, length: int) -> int:
        """Words in a row that every match of a short item has unchanged; 0 for items that the masks find."""
        stretch = min(self.min_words, length)
        if not 0 < stretch < MASKED_WORDS:
            return 0
        changed = stretch - math.ceil(self.min_match * stretch)
        return max(1, stretch // (changed + 1))

    def _table(self, mask: str, words: list[np.ndarray]) -> tuple:
        hashes = [seed_hashes(w, mask) for w in words]
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, int)])
        flat = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        present = np.zeros(1 << 22, dtype=bool)
        present[(flat >> np.uint64(42)).astype(np.int64)] = True
        return flat[order], item[order], place[order], present

    def overlaps(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Verified overlaps: item number, first word in the text, words aligned, and words equal. One for each item at most."""
        words = word_hashes(text)
        lines = set()
        for mask, (hashes, item, place, present) in self.tables:
            seeds = seed_hashes(words, mask)
            at = np.flatnonzero(present[(seeds >> np.uint64(42)).astype(np.int64)])
            low, high = (np.searchsorted(hashes, seeds[at], side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low):
                lines.update((int(item[k]), int(at[i] - place[k])) for k in range(low[i], high[i]))
        best: dict[int, tuple] = {}
        for number, shift in lines:
            found = self._verify(words, self.words[number], shift)
            if found and found[2] > best.get(number, (0, 0, 0))[2]:
                best[number] = found
        return [(number, *found) for number, found in sorted(best.items())]

    def _verify(self, text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """Align the item with the text at ``shift`` and look for a stretch with enough equal words."""
        first, last = max(0, -shift), min(len(item), len(text) - shift)
        stretch = min(self.min_words, len(item))
        if last - first < stretch:
            return None
        same = np.cumsum(np.r_[0, item[first:last] == text[first + shift : last + shift]])
        if (same[stretch:] - same[:-stretch]).max() < self.min_match * stretch:
            return None
        return first + shift, last - first, int(same[-1])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    min_match: float = 0.8,
) -> DataFrame:
    """Documents that hold a passage of a benchmark, some words replaced or not.

    Test items and documents are hashed under the same fixed masks, which skip
    some word positions, so a passage is found although words at those positions
    differ. Around every hit, item and document are aligned and compared word
    by word: a stretch of ``min_words`` words (or the whole item, if shorter)
    must agree in at least ``min_match`` of its words. Short items are looked up
    by the words in a row that the allowed changes leave.

    Returns ``id_col, items`` with one row per input row; ``items`` is an array
    of ``(item, first_word, aligned_words, equal_words)`` and empty for clean
    documents, null and empty texts. Null items and items without words are
    ignored, and items that repeat are each reported. Other columns are ignored.

    The benchmark is the query set: it is sent to the tasks in blocks of at
    most about ``BLOCK_BYTES`` of text, each compared with all documents in one
    pass, so memory stays bounded whatever the benchmark's size.
    """
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("scanned"))
    found = _overlaps(own, benchmark, item_id_col, item_text_col, min_words, min_match)
    return found.select(F.col("id").alias(id_col), "items")


def _overlaps(docs: DataFrame, benchmark: DataFrame, item_id_col: str, item_text_col: str, min_words: int, min_match: float) -> DataFrame:
    """``docs`` with the column ``items`` in place of the text column ``scanned``."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item_id_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").cast("binary").alias("words"))
    items = saved(items.where("item is not null and words is not null"), "benchmark")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("words") + 64)).first()[0] or 0) / BLOCK_BYTES))
    kind = "array<struct<item:string,first_word:int,aligned_words:int,equal_words:int>>"
    out = docs
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in block])
        index: list[BenchmarkIndex] = []

        def batch(texts: list[bytes], sent=sent, index=index, name=f"found_{k}") -> dict[str, list]:
            if not index:
                index.append(BenchmarkIndex(sent.value, min_words, min_match))
            names = ("item", "first_word", "aligned_words", "equal_words")
            found = [index[0].overlaps(bytes(t)) for t in texts]
            return {name: [[dict(zip(names, (index[0].ids[o[0]], *o[1:]))) for o in overlaps] for overlaps in found]}

        again = out if k == blocks - 1 else out.withColumn("more", F.col("scanned"))
        out = map_texts(again, "scanned", f"found_{k} {kind}", batch)
        out = out.withColumnRenamed("more", "scanned")
    found = [f"found_{k}" for k in range(blocks)]
    return out.withColumn("items", F.concat(*(F.col(c) for c in found))).drop(*found)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", min_words: int = 13, min_match: float = 0.8,
) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with their own columns."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(f"`{text_col}`").alias("scanned"))
    found = _overlaps(rows, benchmark, item_id_col, item_text_col, min_words, min_match)
    return found.where(F.size("items") == 0).select("doc.*")

"""Near-duplicate documents by SimHash fingerprints that meet at a value between them."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import map_texts, saved
from strata.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half of the shingle hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64, count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 65536):
        block = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The columns of ``docs`` but the text, and ``fingerprint`` (long) of the whole text."""

    def batch(texts: list[bytes]) -> dict[str, list]:
        return {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs, text_col, "fingerprint long", batch)


def _flips(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` bits, as signed longs."""
    masks = [sum(1 << p for p in chosen) for k in range(radius + 1) for chosen in combinations(range(BITS), k)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that join all within ``max_distance`` bits.

    Every fingerprint is filed in the table under the values up to half the
    distance away, found by flipping its bits, and looked up in the same way
    with the other half. Two
    fingerprints within ``max_distance`` bits always meet at a value between
    them, so no link is lost. A table entry holds at most one fingerprint per
    mask, however many near copies the corpus has, and its members are linked
    to the entry's first one rather than to each other. The complete distance
    of every link is checked at the end.
    """
    filed, looked_up = _flips(max_distance // 2), _flips(max_distance - max_distance // 2)
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("flip"), F.lit(i < len(filed)).alias("filed")) for i, m in enumerate(looked_up)))
    fp = F.col("fingerprint")
    entries = distinct.select("fingerprint", F.explode(masks).alias("m"))
    entries = entries.select("fingerprint", fp.bitwiseXOR(F.col("m.flip")).alias("entry"), F.col("m.filed").alias("filed"))
    first = F.min(F.when(F.col("filed"), fp)).over(Window.partitionBy("entry"))
    met = entries.select("fingerprint", first.alias("other")).where(fp != F.col("other"))
    return met.where(F.bit_count(fp.bitwiseXOR(F.col("other"))) <= max_distance)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Key, fingerprint and group of every row: ``id, hash_a, hash_b, fingerprint, component, component_id``."""
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    own = own.select("id", *_row_key("id", "text"), "text")
    marked = saved(fingerprints(own, "text", shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    grouped = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    named = distinct.join(grouped, distinct.fingerprint == grouped.node, "left")
    named = named.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(lowest, "component").drop("first_id"), "fingerprint")


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """96 hashed bits of a row's id and whole text, which tell rows apart even where ids repeat or are null."""
    return [F.xxhash64(id_col, text_col).alias("hash_a"), F.hash(text_col, id_col).alias("hash_b")]


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``max_distance`` differing bits, the document itself included. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows with a
    null id get a group too, but never name one; a group of such rows alone has
    a null ``component_id``. Other columns of ``docs`` are ignored.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    return grouped.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Of rows that share that id, the one with the smallest hash of its text
    stays, and a row that repeats exactly stays once. A row with a null id
    stays only if its whole group has none. Columns are those of ``docs``.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    rank = F.struct(F.col("id").isNull().alias("nameless"), "id", "hash_a", "hash_b")
    first = grouped.groupBy("component").agg(F.min(rank).alias("first")).select("first.hash_a", "first.hash_b")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    rows = rows.select("doc", *_row_key(f"doc.`{id_col}`", f"doc.`{text_col}`"))
    same = Window.partitionBy("hash_a", "hash_b").orderBy("hash_a")
    return rows.join(first, ["hash_a", "hash_b"]).withColumn("nth", F.row_number().over(same)).where("nth = 1").select("doc.*")

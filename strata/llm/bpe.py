"""Byte-level BPE token ids of whole texts, with passages that texts share encoded once.

A rolling hash over the last bytes cuts texts where their content says so, so
equal passages give equal chunks wherever they stand. Chunks that occur more
than once are encoded once and their ids handed to all texts that hold them;
everything between is encoded in place. A cut can fall within a word, so the
text around each join is encoded again, as far as it takes until the new ids
and those of the next chunk agree on where a word starts. From there on both are
what encoding the whole text gives.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.llm.common import key_filter, saved

# Chunks are about 2 ** CHUNK_BITS bytes long, and no shorter than LEAST_CHUNK.
CHUNK_BITS, LEAST_CHUNK = 10, 128
_GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end: after 16 bytes whose rolling hash starts with zeros, between characters."""
    codes = np.frombuffer(text, np.uint8)
    h = _GEAR[codes]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint32(step)
    ends, last = [], 0
    for end in (np.flatnonzero(h[15:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 16).tolist():
        if end - last >= LEAST_CHUNK and codes[end] & 0xC0 != 0x80:
            ends.append(end)
            last = end
    return [*ends, len(text)]


# How byte-level BPE splits a text into words before it merges bytes within them
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """Encoder and decoder of a byte-level BPE tokenizer file in the JSON format of the tokenizers library.

    The texts are encoded by tiktoken, which is several times faster and merges
    by id; so the file's merges must make ids in rising order, as training does.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain_split = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        plain_added = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        vocabulary = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merged = [vocabulary[a + b] for a, b in pairs]
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or not plain_split or not plain_added or merged != sorted(merged):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        # printable bytes stand for themselves, the others for the characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t["content"]: t["id"] for t in added}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        text_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.bytes = [text_of.get(i, b"") for i in range(max(text_of) + 1)]
        self.lengths = np.array([len(b) for b in self.bytes])
        # a space before a visible character starts a word wherever it stands
        self.starts = np.array([len(b) > 1 and b[0] == 32 and 32 < b[1] < 127 for b in self.bytes])
        # How far the text beyond a place can change how it is split there: an added token, a character or "'re"
        self.margin = max((len(t.encode()) for t in special), default=0) + 4

    def ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode(), allowed_special="all").astype(np.int32)

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))

    def _word_before_end(self, ids: np.ndarray) -> int | None:
        """The last token that surely starts a word, at least the margin before the end."""
        before_end = np.cumsum(self.lengths[ids[::-1]])[::-1]
        safe = np.flatnonzero(self.starts[ids] & (before_end >= self.margin))
        return int(safe[-1]) if len(safe) else None

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of a text from those of its two parts."""
        if not len(left) or not len(right):
            return right if len(right) else left
        near = max(len(left) - 4 * self.margin, 0)
        at = self._word_before_end(left[near:])
        at = near + at if at is not None else self._word_before_end(left) or 0
        tail, take = self.text(left[at:]), self.margin
        while True:
            # as many tokens of the right part as end where a word starts
            take = min(2 * take, len(right))
            while take < len(right) and not self.starts[right[take]]:
                take += 1
            ahead = right[:take]
            window = tail + self.text(ahead)
            again = self.ids(window)
            if take == len(right):
                return np.concatenate([left[:at], again])
            new_at = np.cumsum(self.lengths[again]) - self.lengths[again]
            old_at = len(tail) + np.cumsum(self.lengths[ahead]) - self.lengths[ahead]
            new = np.flatnonzero(self.starts[again] & (new_at >= len(tail) + self.margin) & (new_at <= len(window) - self.margin))
            old = np.flatnonzero(self.starts[ahead])
            _, agreed, same = np.intersect1d(new_at[new], old_at[old], assume_unique=True, return_indices=True)
            if len(agreed):
                return np.concatenate([left[:at], again[: new[agreed[0]]], right[old[same[0]] :]])


@functools.lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of each whole text, as the tokenizer's own encoder gives them.

    ``tokenizer_file`` is read by the driver. Null texts count as empty and have
    no ids; repeated rows stay; a column ``ids`` of ``docs`` is replaced. No
    special tokens are added, but those that stand in a text are found. An empty
    table gives an empty result.

    Texts that share a chunk with another are found by joins on digests, and
    only they and the ids of shared chunks move between tasks.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(_definition(tokenizer_file))
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    others = [c for c in docs.columns if c not in (text_col, "ids")]
    rest = F.struct(F.col(f"`{text_col}`").isNull().alias("no text"), *(F.col(f"`{c}`") for c in others))
    rows = docs.select(rest.alias("doc"), text.alias("text")).withColumn("text_key", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = 0
                for end in chunk_ends(text) if text else []:
                    found.append((key, start, end, hashlib.blake2b(text[start:end], digest_size=16).digest()))
                    start = end
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["text_key", "from", "to", "chunk"])

    chunks = saved(rows.select("text_key", "text").mapInArrow(cut, "text_key binary, from long, to long, chunk binary"), "chunks")
    first_use = F.min(F.struct("text_key", "from", "to")).alias("first")
    shared = saved(chunks.groupBy("chunk").agg(F.count("*").alias("uses"), first_use).where("uses > 1").select("chunk", "first"), "shared-chunks")
    uses = saved(chunks.join(shared.select("chunk"), "chunk").distinct(), "chunk-uses")
    may_share = key_filter(uses.select(F.xxhash64("text_key")))
    hashed = rows.select("doc", "text", "text_key", F.xxhash64("text_key").alias("hash"))

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_share(batch.column(3).to_numpy())))

    together = saved(hashed.mapInArrow(sharing, hashed.schema), "sharing-texts")

    # one text gives each shared chunk; its copies are dropped before anything is encoded
    owners = shared.groupBy("first.text_key").agg(F.collect_list(F.struct("first.from", "first.to", "chunk")).alias("own"))
    given = together.select("text_key", "text").join(owners, "text_key").select("text", F.explode("own").alias("own"))
    given = given.select("own.chunk", F.expr("substring(text, cast(own.from as int) + 1, cast(own.to - own.from as int))").alias("text"))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value)
        for batch in batches:
            made = [codec.ids(text).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], names=["chunk", "encoded"])

    encoded = saved(given.groupBy("chunk").agg(F.min("text").alias("text")).mapInArrow(encode_chunks, "chunk binary, encoded binary"), "encoded-chunks")
    known = uses.join(encoded, "chunk").groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("from", "to", "encoded"))).alias("known"))

    out = StructType([*rows.select("doc", "text").schema.fields]).add("ids", ArrayType(IntegerType()))
    ids_type = to_arrow_schema(out).field("ids").type

    def encode_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value)
        for batch in batches:
            made = []
            for text, known in zip(batch.column(1), batch.column(2)):
                text, so_far, at = text.as_py(), np.zeros(0, np.int32), 0
                for chunk in [*(known.as_py() or []), {"from": len(text), "to": len(text), "encoded": b""}]:
                    if chunk["from"] > at:
                        so_far = codec.join(so_far, codec.ids(text[at : chunk["from"]]))
                    so_far = codec.join(so_far, np.frombuffer(chunk["encoded"], np.int32))
                    at = chunk["to"]
                made.append(so_far)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(made, ids_type)], names=["doc", "text", "ids"])

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value)
        for batch in batches:
            batch = batch.filter(pa.array(~may_share(batch.column(3).to_numpy())))
            made = pa.array([codec.ids(text.as_py()) for text in batch.column(1)], ids_type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], made], names=["doc", "text", "ids"])

    joined = together.join(known, "text_key", "left").select("doc", "text", "known")
    made = hashed.mapInArrow(encode_alone, out).unionByName(joined.mapInArrow(encode_around, out))
    text = F.when(~F.col("doc")["no text"], F.col("text").cast("string").cast(docs.schema[text_col].dataType)).alias(text_col)
    return made.select(*(text if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "ids"), "ids")


def decode_ids(df: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``df`` with a column ``decoded``: the text that token ids stand for, special tokens included.

    Null ids give null, no ids an empty text; bytes that are not UTF-8 become
    replacement characters. A column ``decoded`` of ``df`` is replaced.
    """
    tokenizer = df.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))

    @F.pandas_udf("string")
    def decode(ids):
        codec = _codec(tokenizer.value)
        return ids.map(lambda row: None if row is None else codec.text(row).decode(errors="replace"))

    return df.withColumn("decoded", decode(F.col(ids_col).cast("array<int>")))

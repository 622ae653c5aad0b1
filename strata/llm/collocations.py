"""Phrases whose words stand together more often than chance, per language.

Counting every phrase of a large corpus exactly would move and hold a counter
for each of them, most of which occur once. So the texts are read twice. The
first reading deals phrases to hash partitions, and each partition keeps a
Misra-Gries summary with more counters than its phrases divided by the wanted
frequency, in which every frequent phrase survives. The second reading counts
only phrases that may have survived, by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved

MAX_WORDS = 5
COUNTED = ["lang", "words", "phrase", "times"]
# A piece of text ends at one of these bytes; a word is a run of other bytes than space and tab.
PIECE_END = b".,;:!?\n\x0b\x0c\r"
SPACE = b" \t"

# Text that one step of a task handles at once, and phrases in one summary that a task sends.
BLOCK_BYTES = 1_000_000
BLOCK_PHRASES = 5_000_000
# Phrases that the second reading gathers in a task before it spells them out, and different
# ones that it adds up before it hands them on.
HELD_PHRASES = 400_000
SENT_PHRASES = 1_000_000
# Phrases dealt to one hash partition, and the codes that tell them apart there. Phrases
# that share a code are counted together, which can only let more of them survive. The fewer
# codes there are for a phrase, the fewer bits tell one code of a summary from the next.
PARTITION_PHRASES = 8_000_000
CODE_BITS = 19
# Counters that a summary keeps for each one it needs: more of them let fewer rare phrases survive.
SPARE_COUNTERS = 16
# The surviving codes reach the second reading as one bitmap with up to this many bits. A
# fuller bitmap lets more rare phrases be counted; it loses none.
MAX_BITMAP_BITS = 1 << 29
BITS_PER_SURVIVOR = 8

_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACE)] = 1
_KIND[list(PIECE_END)] = 2
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(odd: np.uint64, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, odd, np.uint64)]), dtype=np.uint64)


class _Powers:
    """Powers of the two hash bases and of their inverses modulo 2^64, grown as longer texts come."""

    def __init__(self):
        self.up, self.down = [], []

    def reach(self, n: int) -> None:
        if not self.up or len(self.up[0]) <= n:
            self.up = [_powers(odd, n) for odd in _ODD]
            self.down = [_powers(np.uint64(pow(int(odd), -1, 1 << 64)), n) for odd in _ODD]


_POWERS = _Powers()


class Words:
    """Words of some texts of one language, as places in a byte string, with the hashes of all their phrases."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang, self.text = lang, b"\n".join(texts).translate(_LOWER)
        codes = np.frombuffer(self.text, np.uint8)
        kind = _KIND[codes]
        inside = np.concatenate([[0], (kind == 0).view(np.int8), [0]])
        edges = np.flatnonzero(np.diff(inside))
        self.start, self.end = edges[::2].astype(np.int32), edges[1::2].astype(np.int32)
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.start] if len(self.start) else np.zeros(0, np.int32)
        self.seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, which: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to MAX_WORDS words: the first words of all phrases within a piece, and the phrases' hashes."""
        codes = np.frombuffer(self.text, np.uint8)
        _POWERS.reach(len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _POWERS.up[which][: len(codes)], out=sums[1:])
        words = _mix((sums[self.end] - sums[self.start]) * _POWERS.down[which][self.start] + self.seed)
        so_far = words
        for n in range(1, MAX_WORDS + 1):
            if n > 1:
                so_far = _mix(so_far[:-1] * _ODD[which] + words[n - 1 :])
            if not len(so_far):
                return
            whole = np.flatnonzero(self.piece[: len(so_far)] == self.piece[n - 1 :])
            yield n, whole, so_far[whole]

    def phrase(self, first: int, n: int) -> str:
        return b" ".join(self.text[self.start[i] : self.end[i]] for i in range(first, first + n)).decode()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The texts of a task by language, some megabytes at a time; texts longer than that are cut where a piece ends."""
    waiting: dict[str, list[bytes]] = {}
    held: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            while text:
                part, text = text, b""
                if len(part) > BLOCK_BYTES:
                    cut = max(part.rfind(bytes([end]), 0, BLOCK_BYTES) for end in PIECE_END) + 1
                    cut = cut or min((at for end in PIECE_END if (at := part.find(bytes([end]), BLOCK_BYTES)) >= 0), default=len(part))
                    part, text = part[:cut], part[cut:]
                waiting.setdefault(lang, []).append(part)
                held[lang] = held.get(lang, 0) + len(part)
                if held[lang] >= BLOCK_BYTES:
                    yield Words(lang, waiting.pop(lang))
                    held[lang] = 0
    for lang, texts in waiting.items():
        yield Words(lang, texts)


def _places(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Hash partition and code of every phrase, as one number that grows with the hash."""
    return ((hashes >> np.uint64(18)) * np.uint64(partitions)) >> np.uint64(46 - CODE_BITS)


def merge_summaries(summaries: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of all phrases that the given ones (codes and counts) cover.

    When more than ``capacity`` codes are held, the count of the next one is
    taken off all, and codes without a count go. Returns codes, counts and what
    was taken off in all: no code has occurred more often than its count and that.
    """
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    size, taken = 0, 0

    def merge():
        nonlocal held, size, taken
        # codes are short, so a code and its count sort as one number
        both = np.sort((np.concatenate([c for c, _ in held]) << 37) | np.concatenate([n for _, n in held]))
        codes, counts = both >> 37, both & ((1 << 37) - 1)
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        codes, counts = codes[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(codes) > capacity:
            off = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            codes, counts, taken = codes[counts > off], counts[counts > off] - off, taken + off
        held, size = [(codes, counts)], len(codes)

    for summary in summaries:
        held.append(summary)
        size += len(summary[0])
        if size > 2 * capacity:
            merge()
    merge()
    return *held[0], taken


def _packed_numbers(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed with all their low bytes first: few values are frequent, so most take less than a byte."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked_numbers(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[4:], 4 * int.from_bytes(data[:4], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _packed_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpacked_rows(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _summed(tables: list[pa.Table | None]) -> pa.Table:
    """Phrases of all tables, each once with the sum of its counts."""
    rows = pa.concat_tables([t for t in tables if t is not None])
    keys = [c for c in rows.column_names if c != "times"]
    return rows.group_by(keys).aggregate([("times", "sum")]).rename_columns([*keys, "times"])


def _surviving(texts: DataFrame, threshold: int) -> tuple[np.ndarray, int, int]:
    """Bitmap of the phrases that may occur ``threshold`` times, with its partitions and its bits for each of them."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    mass = max(size * MAX_WORDS // 6, 1)
    partitions = min(mass // PARTITION_PHRASES + 1, 1 << 18)
    bits = min(mass // threshold * BITS_PER_SURVIVOR, MAX_BITMAP_BITS) // partitions // 8 * 8 + 64
    bits = min(bits, 1 << CODE_BITS)
    kind = np.uint32 if partitions << CODE_BITS <= 1 << 32 else np.uint64

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def send():
            places = np.sort(np.concatenate(held))
            starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            counts = np.diff(starts, append=len(places))
            places = places[starts].astype(np.int64)
            parts = places >> CODE_BITS
            edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]]))
            spans = list(zip(edges[:-1], edges[1:]))
            steps = [np.diff(places[a:b] & ((1 << CODE_BITS) - 1), prepend=0) for a, b in spans]
            columns = [
                pa.array(parts[edges[:-1]], pa.int64()),
                pa.array([_packed_numbers(s) for s in steps], pa.binary()),
                pa.array([_packed_numbers(counts[a:b]) for a, b in spans], pa.binary()),
                pa.array(np.add.reduceat(counts, edges[:-1]), pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "steps", "counts", "mass"])

        for words in _blocks(batches):
            for _, _, hashes in words.hashes(0):
                held.append(_places(hashes, partitions).astype(kind))
                n += len(hashes)
            if n >= BLOCK_PHRASES:
                yield send()
                held, n = [], 0
        if n:
            yield send()

    def survivors(key: tuple, rows: pa.Table) -> pa.Table:
        summaries = ((np.cumsum(_unpacked_numbers(s.as_py())), _unpacked_numbers(c.as_py())) for s, c in zip(rows.column("steps"), rows.column("counts")))
        capacity = SPARE_COUNTERS * (sum(rows.column("mass").to_pylist()) // threshold + 1)
        codes, sizes, taken = merge_summaries(summaries, capacity)
        marked = np.zeros(bits, bool)
        marked[(codes[sizes + taken >= threshold] * bits) >> CODE_BITS] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "marked": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    summaries = texts.mapInArrow(summarise, "part long, steps binary, counts binary, mass long")
    found = summaries.groupBy("part").applyInArrow(survivors, "part long, marked binary").collect()
    bitmap = np.zeros((partitions, bits // 8), np.uint8)
    for row in found:
        bitmap[row.part] = np.frombuffer(row.marked, np.uint8)
    return bitmap.ravel(), partitions, bits


def count_phrases(texts: DataFrame, threshold: int) -> DataFrame:
    """How often each phrase of 1 to MAX_WORDS words occurs, for phrases that occur ``threshold`` times or more.

    ``texts`` has ``lang`` and ``text``. Returns ``lang, words, phrase, times``;
    the row with 0 words says how many words the language has in all.
    """
    texts = texts.select("lang", F.col("text").cast("binary").alias("text"))
    bitmap, partitions, bits = _surviving(texts, threshold)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def in_bitmap(hashes: np.ndarray) -> np.ndarray:
        places = _places(hashes, partitions)
        code = places & np.uint64((1 << CODE_BITS) - 1)
        bit = (places >> np.uint64(CODE_BITS)) * np.uint64(bits) + ((code * np.uint64(bits)) >> np.uint64(CODE_BITS))
        return np.flatnonzero((shared.value[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128)

    def packed(rows: pa.Table) -> pa.RecordBatch:
        """Phrases as one row for each hash partition, with its phrases in a compressed piece."""
        rows = rows.sort_by([("part", "ascending"), ("phrase", "ascending")])
        parts = rows.column("part").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])).tolist()
        pieces = [_packed_rows(rows.slice(a, b - a).select(COUNTED)) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(parts[edges[:-1]]), pa.array(pieces, pa.binary())], names=["part", "phrases"])

    def tally(held: list[tuple]) -> pa.Table:
        """Phrases of some blocks with their counts, told apart by both hashes and spelt out once each."""
        block, n, first, one, two, times = (np.concatenate(c) for c in list(zip(*held))[1:])
        order = np.argsort(one)
        a, b = one[order], two[order]
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        blocks = {int(h[1][0]): h[0] for h in held}
        of = order[starts]
        places = list(zip(block[of].tolist(), first[of].tolist(), n[of].tolist()))
        columns = [pa.array([blocks[i].lang for i, _, _ in places]), pa.array(n[of], pa.int64()), pa.array([blocks[i].phrase(at, size) for i, at, size in places])]
        parts = (_places(a[starts], partitions) >> np.uint64(CODE_BITS)).astype(np.int64)
        return pa.table([pa.array(parts), *columns, pa.array(np.add.reduceat(times[order], starts), pa.int64())], names=["part", *COUNTED])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, totals, sums = [], 0, {}, None
        for i, words in enumerate(_blocks(batches)):
            totals[words.lang] = totals.get(words.lang, 0) + len(words)
            for (n, first, one), (_, _, two) in zip(words.hashes(0), words.hashes(1)):
                hit = in_bitmap(one)
                if len(hit):
                    one, two, first = one[hit], two[hit], first[hit]
                    order = np.argsort(one)
                    a, b = one[order], two[order]
                    starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
                    of = order[starts]
                    held.append((words, np.full(len(of), i), np.full(len(of), n), first[of], one[of], two[of], np.diff(starts, append=len(order))))
                    size += len(of)
            if size >= HELD_PHRASES:
                sums = _summed([sums, tally(held)])
                held, size = [], 0
                if len(sums) >= SENT_PHRASES:
                    yield packed(sums)
                    sums = None
        if held:
            sums = _summed([sums, tally(held)])
        if sums:
            yield packed(sums)
        if totals:
            none = [0] * len(totals)
            yield packed(pa.table([none, list(totals), none, [""] * len(totals), list(totals.values())], names=["part", *COUNTED]))

    def add_up(rows: pa.Table) -> pa.Table:
        summed = _summed([_unpacked_rows(piece.as_py()) for piece in rows.column("phrases")])
        return summed.filter((pc.field("words") == 0) | (pc.field("times") >= threshold))

    counted = texts.mapInArrow(count, "part long, phrases binary")
    return counted.groupBy("part").applyInArrow(add_up, "lang string, words long, phrase string, times long")


def collocations(docs: DataFrame, min_count: int = 100, absorbed_from: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to MAX_WORDS words of every language that occur most beyond chance.

    ``docs`` has ``lang`` (null counts as "und") and ``text`` (null counts as
    empty); other columns are ignored, and repeated rows count as often as they
    occur. Letters A to Z are lower-cased. Phrases lie within a piece of text:
    a line, or a part of it between marks of punctuation.

    A phrase that occurs ``a`` times (``min_count`` or more) is cut in two at
    each place between its words. With ``l`` and ``r`` occurrences of the parts
    and ``n`` words in the language, a cut scores ``1000 * a * n / (l * r)``,
    rounded down; the least score counts, and of equal ones the first cut. Phrases
    within a longer one that has at least ``absorbed_from`` percent of their
    occurrences are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, then
    ``a``, both falling, then phrase. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = saved(count_phrases(texts, min_count), "phrases")
    totals = counted.where("words = 0").select("lang", F.col("times").alias("n"))
    known = counted.where("words > 0").select("lang", "phrase", "times")
    phrases = counted.where("words > 1")

    head = F.expr("substring_index(phrase, ' ', cut)")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("times").alias("a"), "cut", head.alias("head"), F.substring("phrase", F.length(head) + 2, F.length("phrase")).alias("tail"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r")), ["lang", "tail"]).join(totals, "lang")
    wide = {c: f"cast({c} as decimal(19, 0))" for c in ("l", "r", "n")}
    cuts = cuts.withColumn("score", F.expr(f"(cast(1000 * a as decimal(19, 0)) * {wide['n']}) div ({wide['l']} * {wide['r']})"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    inner = F.expr("flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    within = phrases.where("words > 2").withColumn("w", F.split("phrase", " ")).select("lang", "times", F.explode(inner).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    free = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_from * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score")

"""Phrase mining against plain counting, on small texts built here."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import collocations as mining


def plain(rows, min_count, absorbed_from, top):
    """The same phrases by counting all of them."""
    f, n = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, times in f.items():
        kept = {p: a for p, a in times.items() if len(p) > 1 and a >= min_count}
        absorbed = {
            p[i : i + m]
            for p, a in kept.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
            if 100 * a >= absorbed_from * times[p[i : i + m]]
        }
        scored = []
        for p, a in kept.items():
            if p not in absorbed:
                score, _, l, r = min((1000 * a * n[lang] // (times[p[:k]] * times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["the", "The", "of", "é", "New", "York", "city", "(hall)", "a"]
    weights = [9, 4, 6, 2, 1, 1, 1, 1, 3]
    rows = [(pick.choice(["en", "en", "de", None]), "".join(w + pick.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for w in pick.choices(words, weights, k=60))) for _ in range(60)]
    rows += [("en", "New York city (hall) stands"), ("en", None), ("fr", ""), ("fr", " .;\n"), ("en", "New York city (hall) stands")] * 9
    return rows + [("en", "new york " * 300), ("a language with a long name", "so it is " * 40), ("a language with a long nose", "so it is " * 40)]


@pytest.mark.parametrize("min_count, absorbed_from, top", [(5, 100, 1000), (12, 60, 7)])
def test_phrases_as_counted_plainly(spark, texts, min_count, absorbed_from, top):
    df = spark.createDataFrame(texts, "lang string, text string").withColumns({c: F.lit(1) for c in ("words", "phrase", "times", "part", "n", "a", "l")})
    got = mining.collocations(df.repartition(3), min_count, absorbed_from, top)
    assert sorted(tuple(r) for r in got.collect()) == plain(texts, min_count, absorbed_from, top)
    assert mining.collocations(df.limit(0)).count() == 0


def test_small_blocks_change_nothing(texts, monkeypatch):
    """Cutting long texts keeps every phrase: blocks end where pieces end."""
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array([lang or "und" for lang, _ in texts]), pa.array([(t or "").encode() for _, t in texts])], names=["lang", "text"])

    def phrases():
        return collections.Counter((b.lang, b.phrase(i, n)) for b in mining._blocks([batch]) for n, first, _ in b.hashes(0) for i in first)

    whole = phrases()
    monkeypatch.setattr(mining, "BLOCK_BYTES", 50)
    assert phrases() == whole


def test_summaries_keep_frequent_codes():
    pick = np.random.default_rng(3)
    stream = np.concatenate([pick.integers(0, 1 << 26, 40_000), np.repeat(np.arange(50), 101)])
    pick.shuffle(stream)
    summaries = [np.unique(part, return_counts=True) for part in np.array_split(stream, 30)]
    capacity = len(stream) // 100 + 1
    codes, counts, taken = mining.merge_summaries(iter(summaries), capacity)
    assert len(codes) <= capacity and taken < 101
    assert set(range(50)) <= set(codes.tolist())
    true = dict(zip(*(x.tolist() for x in np.unique(stream, return_counts=True))))
    assert all(n <= true[c] <= n + taken for c, n in zip(codes.tolist(), counts.tolist()))


def test_phrases_handed_on_in_pieces_add_up(spark, texts, monkeypatch):
    whole = sorted(map(tuple, mining.count_phrases(spark.createDataFrame(texts, "lang string, text string").na.fill("und"), 3).collect()))
    for limit in ("BLOCK_PHRASES", "HELD_PHRASES", "SENT_PHRASES"):
        monkeypatch.setattr(mining, limit, 1)
    parts = spark.createDataFrame(texts, "lang string, text string").na.fill("und").repartition(3)
    assert whole and sorted(map(tuple, mining.count_phrases(parts, 3).collect())) == whole


def test_a_code_of_a_summary_takes_less_than_a_byte():
    steps = np.random.default_rng(4).geometric(1 / 30, 20_000)
    packed = mining._packed_numbers(steps)
    assert len(packed) < len(steps) and mining._unpacked_numbers(packed).tolist() == steps.tolist()

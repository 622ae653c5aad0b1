"""Corpus operators against brute force, round trips and held-out labels, on small rows built here."""

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, decontaminate, language_model, line_dedup, mixing, quality, simhash, toxicity
from strata.llm import personal_data as pii
from strata.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "va") for b in ("na", "pe", "di", "go", "fu", "li", "mo")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, null, empty, repeated and very long texts, repeated and null ids, and columns whose names operators use."""
    rows = [(i, prose(i, 80), "en", f"s{i % 3}") for i in range(12)]
    rows += [(20, prose(1, 80), "en", "s0"), (21, None, None, None), (22, "", "de", "s1"), (22, "", "de", "s1"), (None, "lona", "en", "s1"), (23, prose(99, 30000), "fr", "s2")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {c: F.lit(1) for c in ("size", "score", "page", "doc", "fingerprint", "items", "frequent")}
    )


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_join_all_within_the_distance(spark, distance):
    pick = random.Random(distance)
    values = {pick.getrandbits(63) for _ in range(6)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in pick.sample(range(63), k)) for k in (1, 2, 2, 3, 4)}
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).collect()
    assert all(0 < (a ^ b).bit_count() <= distance for a, b in links)

    def groups(pairs):
        name = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                name[a] = name[b] = min(name[a], name[b])
        return name

    assert groups(links) == groups([p for p in itertools.combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= distance])


def test_near_copies_leave_one_document(docs, spark):
    groups = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert {(20, 1), (1, 1), (21, 21), (22, 21)} <= groups
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([*range(12), 21, 23, None], key=str)
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "abcd"[min(i % 9, 3)], 1 + i % 7) for i in range(3000)] + [(-1, None, 40), (-2, "a", None), (-3, "e", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(sized).select("doc.*", "source_size", "target", "copies", "taken").collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * (r.size or 0) for r in got)
    total, taken = sum(s or 0 for *_, s in rows), collections.Counter()
    for r in got:
        taken[r.source] += r.taken
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert 1.5 * total - 40 <= sum(taken.values()) <= 1.5 * total
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size and abs(taken[s] - t) <= 40 for s, (t, size) in targets.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(sized.repartition(5)).select("doc.*", "source_size", "target", "copies", "taken").collect()))
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_lines_that_a_site_repeats_go(spark):
    rows = [(i, "x", f"Menu\n{prose(i, 5)}\n\n  Menu ") for i in range(20)] + [(99, "y", "Menu"), (98, None, None), (97, "x", "")]
    pages = spark.createDataFrame(rows, "frequent long, site string, text string")
    got = {r.page.frequent: (r.page.text, r.lines_dropped) for r in line_dedup.drop_boilerplate_lines(pages, "site", "text").collect()}
    assert got == {i: (f"{prose(i, 5)}\n", 2) for i in range(20)} | {99: ("Menu", 0), 98: (None, 0), 97: ("", 0)}
    assert line_dedup.drop_boilerplate_lines(pages.limit(0), "site", "text").count() == 0


def test_lines_of_a_page_served_often_go_if_copies_count(spark):
    rows = [(i, "x", "Not found\nTry again" if i % 2 else prose(i, 5)) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, site string, text string")
    for count_copies in (True, False):
        got = line_dedup.drop_boilerplate_lines(pages, "site", "text", count_copies=count_copies).collect()
        assert {r.page.page_id: r.lines_dropped for r in got} == {i: 2 * (i % 2) * count_copies for i in range(20)}


def test_repeated_words_by_counting():
    for seed in range(40):
        words = [w.encode() for w in random.Random(seed).choices("abcd", k=seed)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_keeps_prose_and_fails_noise(spark):
    common = quality.COMMON_WORDS["en"].split()
    text = [" ".join(w for pair in zip(random.Random(i).choices(common, k=150), prose(i, 150).split()) for w in pair) for i in range(30)]
    rows = [(i, t, "en") for i, t in enumerate(text)] + [(100, re.sub(r"(\w+)", r"\1%%%", text[0]), "en"), (101, None, None), (102, "", "en")]
    got = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i in range(30)) and not got[100].kept and not got[100].base_failed
    assert got[101].base_failed and got[102].n_words == 0


def test_benchmark_passages_with_changed_words(docs, spark):
    item = prose(500, 40)
    changed = item.split()
    for i in (4, 13, 22, 31):
        changed[i] = "other"
    rows = [(200, f"{prose(1, 30)} {item.upper()}!"), (201, " ".join(changed)), (202, " ".join(item.split()[:20])), (203, prose(501, 200)), (204, None)]
    texts, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: [i.item for i in r["items"]] for r in decontaminate.benchmark_overlaps(texts, bench).collect()}
    assert found == {200: ["1"], 201: ["1"], 202: ["1"], 203: [], 204: []}
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count()


@pytest.mark.parametrize("length", range(1, 15))
def test_short_benchmark_items_are_found_with_every_allowed_change(length):
    item = [f"w{i}" for i in range(length)]
    index = decontaminate.BenchmarkIndex([(1, " ".join(item).encode()), (2, b"")], 13, 0.8)
    for n in range(4):
        for changed in itertools.combinations(range(length), n):
            text = " ".join(["before", *("other" if i in changed else w for i, w in enumerate(item)), "after"])
            stretch = min(length, 13)
            equal = max(stretch - sum(s <= i < s + stretch for i in changed) for s in range(length - stretch + 1))
            assert bool(index.overlaps(text.encode())) == (equal >= 0.8 * stretch)


def test_toxicity_on_held_out_texts(spark):
    # made-up insults mixed into made-up prose
    def text(i):
        return prose(i, 60) + (" " + " ".join(random.Random(i).sample(["zorgik", "zorgak", "stupid", "idiot"], 3)) if i % 4 == 0 else "")

    texts = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(texts, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(texts, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 300))
    assert scores[300] == scores[301] < 0.5
    rescored = toxicity.score_toxicity(texts.selectExpr("*", "'old' as score"), model)
    assert {r.doc_id: r.score for r in rescored.collect()} == scores
    assert toxicity.score_toxicity(texts.limit(0), model).count() == 0
    toxicity.train_toxicity(texts, labels.limit(0))


def test_lexicon_has_every_frequent_toxic_word(spark):
    # made-up insults, more than two thousand different ones
    slurs = " ".join(f"zo{i}rg" for i in range(2500))
    rows = [(f"{prose(i, 60)} {slurs if i % 2 else ''}", i % 2) for i in range(20)]
    labelled = spark.createDataFrame([(text.encode(), label) for text, label in rows], "text binary, label int")
    assert set(slurs.split()) <= set(toxicity._learn_lexicon(labelled, 4, 0.02, 20.0).words)


def test_language_model_against_plain_counting(spark):
    rows = [(i, prose(i, 30), True) for i in range(20)] + [(50, None, True), (51, "Kana never SEEN words", False), (52, "", None)]
    words, pairs = collections.Counter(), collections.Counter()

    def tokens(text):
        return [*(text or "").lower().split(), None]

    for _, text, train in rows:
        if train:
            words.update(tokens(text))
            pairs.update(zip(["start", *tokens(text)], tokens(text)))
    total, discount = sum(words.values()), max(1, sum(n == 1 for n in words.values())) / len(words)

    def probability(before, word, k=200.0):
        alone = (words[word] - discount if words[word] else discount * len(words)) / total
        history = 21 if before == "start" else words[before]
        return (pairs[before, word] + k * alone) / (history + k)

    assert sum(probability("kana", w) for w in [*words, "unseen"]) == pytest.approx(1)
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    for i, text, _ in rows:
        want = sum(np.log10(probability(a, b)) for a, b in zip(["start", *tokens(text)], tokens(text)))
        assert got[i].score == pytest.approx(want) and got[i].n_known == sum(words[t] > 0 for t in tokens(text))


def test_chat_escape_and_fold(spark):
    pieces = [*chat.CONTROL, "\\", "<", "[", "a", "|", "\n"]
    for seed in range(300):
        text = "".join(random.Random(seed).choices(pieces, k=8))
        assert chat.unescape(chat.escape(text)) == text
        out, mask = chat.render([("user", text), ("assistant", text)])
        assert chat.parse(out) == [("user", text), ("assistant", text)]
        assert [chat.unescape(out[i:j]) for i, j in mask] == [text]
    # a made-up conversation
    events = [(1, 3, 2, "delta", "assistant", "wro"), (1, 1, 1, "delta", "user", "he"), (1, 2, 1, "delta", "user", "y"), (1, 4, 2, "regenerate", "assistant", None), (1, 5, 2, "delta", "assistant", "hello"), (1, 6, 1, "edit", "user", "hi"), (None, 1, 1, "delta", None, None)]
    table = spark.createDataFrame(events, "conversation long, seq long, message long, kind string, role string, text string")
    got = {r.conversation: chat.parse(r.formatted) for r in chat.format_conversations(table).collect()}
    assert got == {1: [("user", "hi"), ("assistant", "hello")], None: [("", "")]}


def test_personal_data_against_plain_search(spark):
    # made-up addresses and numbers
    texts = ["mail ä.b@c.d_e@f.gh or 1.2.3.4.5.6.7.8", "4111 1111 1111 1111, 4111-1111-1111-1112", "call +1 (202) 555-0143 +12", "x" * 30000 + "@a.bc", "1 2 3 " * 4000, None, ""]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: {tuple(s) for s in r.base} for r in found.collect()}
    for i, text in enumerate(texts):
        want = {(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "") if k != "phone" or len(re.sub(r"\D", "", m[0])) >= 9}
        assert {s for s in got[i] if s[0] != "card"} == want
    assert {s for s in got[1]} == {("card", 0, 19)}


def test_pipeline_stages_keep_the_columns_of_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    mixed = corpus_pipeline.run(spark, small)
    assert {*columns} < {*mixed.columns} and 0 < mixed.count() <= docs.count()

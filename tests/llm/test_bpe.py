"""Token ids against the tokenizer's own encoder, for texts that share passages in awkward places."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", " lamp", "  ", "\n\n", " ", "'re", "'", "we'll", "é", "日本", " 12", "345", "…", "<|endoftext|>", "<|endo", "ftext|>", "aaaaaaa", "　", "!?", "\t", "🙂", "s"]


@pytest.fixture(scope="module")
def own():
    return Tokenizer.from_file(FILE)


def text(pick, n):
    return "".join(pick.choice(PARTS) for _ in range(n))


@pytest.mark.parametrize("seed", range(4))
def test_joined_parts_encode_as_the_whole(own, seed):
    codec, pick = bpe._codec(bpe._definition(FILE)), random.Random(seed)
    for _ in range(150):
        whole = text(pick, pick.randrange(1, 300))
        cuts = sorted(pick.sample(range(len(whole) + 1), min(len(whole), pick.randrange(1, 6))))
        pieces = [whole[a:b].encode() for a, b in zip([0, *cuts], [*cuts, len(whole)])]
        got = np.zeros(0, np.int32)
        for piece in pieces:
            got = codec.join(got, codec.ids(piece))
        assert got.tolist() == own.encode(whole, add_special_tokens=False).ids


def test_chunks_follow_content():
    pick = random.Random(1)
    shared = text(pick, 4000).encode()
    a, b = b"one " + shared, text(pick, 500).encode() + shared

    def chunks(data):
        ends = bpe.chunk_ends(data)
        assert ends[-1] == len(data)
        made = [data[i:j] for i, j in zip([0, *ends], ends)]
        assert [c.decode() for c in made] and b"".join(made) == data
        return set(made)

    both = chunks(a) & chunks(b)
    assert sum(map(len, both)) > 0.7 * len(shared)
    assert len(bpe.chunk_ends(b"a" * 100_000)) <= 100_000 / bpe.LEAST_CHUNK + 1
    assert bpe.chunk_ends(b"a") == [1]


def test_whole_texts_and_back(spark, own):
    pick = random.Random(2)
    passages = [text(pick, 900) for _ in range(4)]
    texts = [text(pick, 40) + pick.choice(passages) + text(pick, 40) + pick.choice(passages) for _ in range(30)]
    texts += [None, "", " ", texts[0], texts[0], passages[1], "x" * 30_000, "word " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit(1) for c in ("ids", "doc", "text_key", "chunk", "known", "decoded")})
    encoded = bpe.encode_texts(df.repartition(3), FILE)
    assert sorted(encoded.columns) == sorted(df.columns)
    got = {r.doc_id: r for r in bpe.decode_ids(encoded, FILE).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        ids = own.encode(t or "", add_special_tokens=False).ids
        assert list(got[i].ids) == ids
        assert got[i].decoded == own.decode(ids, skip_special_tokens=False) == (t or "")
    assert bpe.encode_texts(df.limit(0), FILE).count() == 0


def test_decoding_any_ids(spark, own):
    pick = random.Random(3)
    rows = [([pick.randrange(50257) for _ in range(30)],) for _ in range(50)] + [([],), (None,)]
    for r in bpe.decode_ids(spark.createDataFrame(rows, "ids array<int>"), FILE).collect():
        assert r.decoded == (None if r.ids is None else own.decode(r.ids, skip_special_tokens=False))

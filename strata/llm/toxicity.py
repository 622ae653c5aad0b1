"""Toxicity by weak supervision: many voters, a label model, and a linear classifier."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import map_texts, saved

# Insults that are common in each language; voters of their own beside the terms learned from labels.
INSULTS = {
    "en": "idiot moron stupid scum loser trash pathetic worthless disgusting clown bastard bitch asshole retard imbecile",
    "de": "idiot arschloch dummkopf abschaum versager schlampe hurensohn missgeburt wertlos ekelhaft",
    "fr": "idiot imbécile connard salope ordure abruti débile minable crétin dégueulasse",
    "es": "idiota imbécil estúpido basura escoria cabrón inútil asqueroso patético gilipollas",
}
_INSULTS = frozenset(" ".join(INSULTS.values()).split())
STEM_CHARS = (4, 5, 6, 7)

_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: bytes) -> list[str]:
    """Lower-case words of a text, ASCII punctuation aside."""
    return text.translate(_PUNCTUATION).decode("utf-8", "replace").lower().split()


def terms_of(words: list[str]) -> set[str]:
    """Different words (``=idiot``), beginnings of words (``idio``), and beginnings that two different words share (``+idio``)."""
    different = set(words)
    stems = Counter(w[:n] for w in different for n in STEM_CHARS if len(w) > n)
    return {f"={w}" for w in different} | set(stems) | {f"+{stem}" for stem, n in stems.items() if n > 1}


class Lexicon:
    """Terms that toxic texts of the training rows hold far more often than others."""

    def __init__(self, terms: list[str]):
        self.words = frozenset(t[1:] for t in terms if t[0] == "=")
        self.families = frozenset(t[1:] for t in terms if t[0] == "+")
        self.stems = frozenset(t for t in terms if t[0] not in "=+")
        self.heads = frozenset(s[: STEM_CHARS[0]] for s in self.stems | self.families)

    def stemmed(self, words: list[str]) -> tuple[list[str], set[str]]:
        """Words with a learned beginning, and different words that share a learned beginning with another."""
        single, families = [], {}
        for word in words:
            if word[: STEM_CHARS[0]] in self.heads:
                stems = [word[:n] for n in STEM_CHARS if len(word) > n]
                if not self.stems.isdisjoint(stems):
                    single.append(word)
                for stem in self.families.intersection(stems):
                    families.setdefault(stem, set()).add(word)
        return single, {w for family in families.values() if len(family) > 1 for w in family}


FEATURES = ("insults", "learned_words", "learned_stems", "families", "different", "density", "second_person", "shouting", "length")


def features(text: bytes, lexicon: Lexicon) -> list[float]:
    """What the voters and the classifier see of a text, in the order of ``FEATURES``."""
    words = words_of(text)
    stemmed, families = lexicon.stemmed(words)
    insults = [i for i, w in enumerate(words) if w in _INSULTS]
    learned = [w for w in words if w in lexicon.words]
    hits = len(set(learned) | set(stemmed) | families | {words[i] for i in insults})
    near = sum(1 for i in insults if not _YOU.isdisjoint(words[max(0, i - 3) : i + 4]))
    all_hits = max(len(insults) + len(stemmed), len(learned))
    loud = text.count(b"!") / (len(words) + 1)
    return [
        np.log1p(len(insults)), np.log1p(len(learned)), np.log1p(len(stemmed)), np.log1p(len(families)), np.log1p(hits),
        np.log1p(1000 * all_hits / (len(words) + 50)), np.log1p(near), min(loud, 1.0), np.log1p(len(words)) / 10,
    ]


_YOU = frozenset("you your du dein ihr tu toi vous tú usted".split())


def votes(x: np.ndarray) -> np.ndarray:
    """One column per voter: 1 toxic, 0 not toxic, -1 no opinion."""
    insults, learned, stems, families, different, density, near, loud, length = x.T
    some, several = np.log1p(1) - 1e-9, np.log1p(2) - 1e-9
    ballots = [
        np.where(insults >= some, 1, -1),
        np.where(insults >= several, 1, np.where(insults > 0, -1, 0)),
        np.where(learned >= some, 1, 0),
        np.where(learned >= several, 1, -1),
        np.where(stems >= some, 1, 0),
        np.where(stems >= several, 1, -1),
        np.where(families > 0, 1, 0),
        np.where(different >= several, 1, np.where(different > 0, -1, 0)),
        np.where(density >= np.log1p(4), 1, np.where(density < np.log1p(1), 0, -1)),
        np.where(near >= some, 1, -1),
        np.where((loud > 0.3) & (different == 0), 0, -1),
    ]
    return np.stack(ballots, axis=1)


def label_model(ballots: np.ndarray, prior: float, passes: int = 50) -> np.ndarray:
    """Probability that each row is toxic, from its voters' ballots.

    Expectation-maximisation estimates how often each voter gives each ballot on
    toxic and on other rows. Voters that err together would count twice, so in
    every pass their correlation beyond what the class explains is measured,
    and a voter's evidence is divided by the number of voters it moves with.
    """
    given = np.stack([ballots == v for v in (-1, 0, 1)], axis=2).astype(float)  # row, voter, ballot
    toxic = np.clip((ballots == 1).sum(1) / np.maximum((ballots >= 0).sum(1), 1), 0.02, 0.98)
    for _ in range(passes):
        evidence, moved = [], np.zeros((ballots.shape[1],) * 2)
        for weight in (toxic, 1 - toxic):
            rate = (np.einsum("r,rvb->vb", weight, given) + 1) / (weight.sum() + 3)
            evidence.append(np.log(rate))
            rest = (ballots - np.average(ballots, axis=0, weights=weight)) * np.sqrt(weight)[:, None]
            moved += rest.T @ rest
        spread = np.sqrt(np.diag(moved) + 0.02 * len(ballots))  # voters that hardly ever err show no correlation
        together = 1 + np.abs(moved / np.outer(spread, spread)).sum(1) - np.diag(moved) / spread**2
        odds = np.einsum("rvb,vb->r", given, (evidence[0] - evidence[1]) / together[:, None])
        new = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(new - toxic).max() < 1e-6:
            break
        toxic = new
    return toxic


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 0.1, passes: int = 60) -> np.ndarray:
    """Weights (bias last) of a logistic regression on soft labels, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-4])
    w = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - target) + penalty @ w)
        w -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...]

    def score(self, text: bytes) -> float:
        x = float(np.dot(features(text, self.lexicon), self.weights[:-1]) + self.weights[-1])
        return float(1 / (1 + np.exp(-min(max(x, -30.0), 30.0))))


def _learn_lexicon(labelled: DataFrame, min_texts: int, min_share: float, min_lift: float) -> Lexicon:
    """Terms in at least ``min_share`` of the toxic texts, and ``min_lift`` times as frequent there as elsewhere.

    There are at most ``1 / min_share`` times as many as an average toxic text has.
    """

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            seen = Counter((t, y) for text, y in zip(*(c.to_pylist() for c in batch.columns)) for t in terms_of(words_of(text)))
            terms, toxic, other = [], [], []
            for (term, y), n in seen.items():
                terms.append(term), toxic.append(n * y), other.append(n * (1 - y))
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic, pa.int64()), pa.array(other, pa.int64())], names=["term", "toxic", "other"])

    sizes = {y: n for y, n in labelled.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    per_term = labelled.select("text", "label").mapInArrow(count, "term string, toxic long, other long")
    per_term = per_term.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    lift = (F.col("toxic") / max(n_toxic, 1)) / ((F.col("other") + 0.5) / (n_other + 1))
    kept = per_term.where((F.col("toxic") >= max(min_texts, min_share * n_toxic)) & (lift >= min_lift))
    terms = [r.term for r in kept.orderBy("term").collect()]
    return Lexicon(terms)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_labelled: int = 12_000, min_texts: int = 4, min_share: float = 0.02, min_lift: float = 20.0,
) -> ToxicityModel:
    """Learn from labelled rows; the caller leaves out rows that must not be learned from.

    At most ``max_labelled`` labelled rows are used, chosen by a hash of their
    id, so training needs the same time and memory for any corpus. They give a
    lexicon of words and word beginnings. Voters over this lexicon, a list of
    insults, and patterns give ballots; the given label is one more voter that
    may err. The label model turns ballots into probabilities, on which the
    classifier is trained. Rows with a null id, text or label are not used.
    Without labelled rows the classifier learns from the other voters' idea of a
    text with and without insults.
    """
    labels = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    chosen = labels.where("id is not null and label in (0, 1)").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text")).where("text is not null")
    labelled = saved(own.join(F.broadcast(chosen), "id").select("text", "label"), "labelled-texts")  # at most max_labelled ids
    lexicon = _learn_lexicon(labelled, min_texts, min_share, min_lift)
    rows = map_texts(labelled, "text", "x array<double>", lambda texts: {"x": [features(t, lexicon) for t in texts]}).collect()
    label = np.array([r.label for r in rows] + [1, 0])
    x = np.array([r.x for r in rows] + [features(t, lexicon) for t in (b"you stupid worthless idiot " * 3, b"a plain text " * 9)])
    ballots = np.c_[votes(x), label]
    prior = float(np.clip(label.mean(), 0.01, 0.5))
    return ToxicityModel(lexicon, tuple(fit_linear(x, label_model(ballots, prior)).tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, and ``score``: the probability that the whole text is toxic.

    Null and empty texts get the score of a text without any sign of toxicity.
    """
    return map_texts(docs, text_col, "score double", lambda texts: {"score": [model.score(t) for t in texts]})


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", max_score: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``max_score``, with their own columns."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(f"`{text_col}`").alias("text"))
    return score_toxicity(rows, model).where(F.col("score") < max_score).select("doc.*")

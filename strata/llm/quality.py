"""Quality rules: how far a text's make-up diverges from its language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import map_texts, saved

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as with on be at by this are from or was an have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}

# Classes of characters, by the first byte of their UTF-8 form; later bytes belong to the first.
CLASSES = ("lower", "upper", "digit", "space", "line_end", "sentence", "symbol", "other_script")
_CLASS_OF = np.full(256, CLASSES.index("symbol"))
for _name, _bytes in {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "space": b" \t\v\f\r",
    "line_end": b"\n",
    "sentence": b".,;:'\"-()",
    "other_script": range(0xC0, 0x100),
}.items():
    _CLASS_OF[list(_bytes)] = CLASSES.index(_name)
_CLASS_OF[0x80:0xC0] = -1

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"


def class_histogram(text: bytes) -> np.ndarray:
    """Characters of ``text`` in each of ``CLASSES``."""
    by_byte = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    return np.bincount(_CLASS_OF[_CLASS_OF >= 0], by_byte[_CLASS_OF >= 0], minlength=len(CLASSES))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words which the text holds at least twice."""
    n_runs = len(words) - window + 1
    if n_runs < 2:
        return 0
    ids: dict[bytes, int] = {}
    numbers = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    runs = numbers[:n_runs]
    for i in range(1, window):
        if len(ids) ** (i + 1) >= 2**62:  # keep the combined numbers within 64 bits
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(ids) + numbers[i : i + n_runs]
    _, run_of, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[run_of] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _common_bins() -> tuple[dict[str, slice], dict[bytes, list[int]], int]:
    """Where each language's word bins lie in one long histogram, the bins of each word, and the histogram's length.

    A language's last bin is for all words that are not common in it.
    """
    at, length, bins_of = {}, 0, {}
    for language, words in COMMON_WORDS.items():
        for i, word in enumerate(words.split()):
            bins_of.setdefault(word.encode(), []).append(length + i)
        at[language] = slice(length, length + len(words.split()) + 1)
        length = at[language].stop
    return at, bins_of, length


_BINS_AT, _BINS_OF, _N_BINS = _common_bins()


def word_histogram(words: list[bytes]) -> np.ndarray:
    """Counts of each language's common words and of all other words, one language after the other."""
    out = np.zeros(_N_BINS, dtype=np.int64)
    for word in words:
        if word in _BINS_OF:
            out[_BINS_OF[word]] += 1
    for at in _BINS_AT.values():
        out[at.stop - 1] = len(words) - out[at.start : at.stop - 1].sum()
    return out


def js_distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row's histogram to ``reference``; 1 for empty rows."""
    total = rows.sum(axis=1, keepdims=True)
    p, q = rows / np.maximum(total, 1), reference / reference.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum(axis=1) for x in (p, q)]
    distance = np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))
    return np.where(total[:, 0] > 0, distance, 1.0)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with counts and histograms of the whole text."""

    def batch(texts: list[bytes]) -> dict[str, list]:
        out = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "words")}
        for text in texts:
            words = text.split()
            classes = class_histogram(text)
            out["n_words"].append(len(words))
            out["word_chars"].append(int(classes.sum()) - sum(text.count(c) for c in _SPACES))
            out["n_symbols"].append(len(text) - len(text.translate(None, _SYMBOLS)))
            out["n_dup_lines"].append(repeated_lines(text))
            out["n_repeat_words"].append(repeated_words(words))
            out["classes"].append(classes.astype(np.int64).tolist())
            out["words"].append(word_histogram(text.lower().split()).tolist())
        return out

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, text_col, f"{counts}, classes array<long>, words array<long>", batch)


def language_references(statistics: DataFrame, language_col: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character-class and word histograms of each known language, summed over all its documents."""
    known = statistics.where(F.col(language_col).isin(*COMMON_WORDS))
    bins = known.select(F.col(language_col).alias("language"), F.posexplode(F.concat("classes", "words")).alias("bin", "n"))
    sums: dict[str, np.ndarray] = {}
    for language, at, n in bins.groupBy("language", "bin").agg(F.sum("n")).collect():
        sums.setdefault(language, np.zeros(len(CLASSES) + _N_BINS))[at] = n
    split = {k: (v[: len(CLASSES)], v[len(CLASSES) :][_BINS_AT[k]]) for k, v in sums.items()}
    return {k: v for k, v in split.items() if v[0].sum() and v[1].sum()}


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_class_distance: float = 0.27,
    max_word_distance: float = 0.21,
    short_text_slack: float = 0.7,
) -> DataFrame:
    """Judge every text by how far its make-up is from ordinary text.

    Two histograms of the whole text, of character classes and of common
    words, are compared with those of all documents of each language by
    Jensen-Shannon distance. The nearest language counts, so a wrong or missing
    language label does no harm. A text is kept if both distances are within
    their limits; the word limit is wider for short texts, whose histograms are
    uneven by chance: by ``short_text_slack / sqrt(words)``.

    Texts of fewer than ``min_words`` words, or with over
    ``max_repeat_percent`` percent of their words in repeated runs of three,
    fail outright (``base_failed``). That includes null and empty texts.

    Returns one row per input row: ``id_col, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, class_distance, word_distance,
    kept``. If no document has a known language there is nothing to compare
    with and both distances are 0. Other columns of ``docs`` are ignored.
    """
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{language_col}`").alias("language"), F.col(f"`{text_col}`").alias("text"))
    statistics = saved(text_statistics(own), "text-statistics")
    references = language_references(statistics, "language")

    def distances(batches):
        for batch in batches:
            classes, words = (np.array(batch.column(i).to_pylist(), dtype=float).reshape(batch.num_rows, -1) for i in (0, 1))
            pairs = [(js_distance(classes, c), js_distance(words[:, _BINS_AT[k]], w)) for k, (c, w) in references.items()]
            nearest = [np.min(x, axis=0) for x in zip(*pairs)] or [np.zeros(batch.num_rows)] * 2
            rest = [batch.column(i) for i in range(2, batch.num_columns)]
            names = batch.schema.names[2:] + ["class_distance", "word_distance"]
            yield pa.RecordBatch.from_arrays(rest + [pa.array(x) for x in nearest], names=names)

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.select("id", *counts).schema.fields]
    judged = statistics.select("classes", "words", "id", *counts)
    judged = judged.mapInArrow(distances, ", ".join([*fields, "class_distance double", "word_distance double"]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    word_limit = max_word_distance + short_text_slack / F.sqrt("n_words")
    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= word_limit)
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & near)
    return judged.select(F.col("id").alias(id_col), *counts, "base_failed", "class_distance", "word_distance", "kept")

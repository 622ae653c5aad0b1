"""Personal data in texts: labelers vote, their reliability is estimated, a span classifier decides."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved

KINDS = ("email", "ip", "card", "phone")

# Exact forms. Possessive quantifiers and look-behinds keep the search linear in long runs without changing a match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms: written-out addresses, numbers without a country code or with other separators.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[a-z0-9-]{1,63}+){1,5}+",
    "card": r"(?<![0-9A-Za-z.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9A-Za-z])",
}
# Cheap signs without which a text can hold no match of a kind; most texts have none and are not searched further.
SIGNS = {"email": r"@|[\[(] ?[aA][tT] ?[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"[0-9]"}
# Words that introduce personal data of each kind, and well-known names in it.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|host|address|server|client|login|adresse|dirección)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|cell|telefon|téléphone|teléfono)\b",
}
GAZETTEER = {
    "email": r"(?i)(?:gmail|yahoo|hotmail|outlook|icloud|proton|mail|example)[^@]*$",
    "ip": r"^(?:10|127|172|192)\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+?(?:1|3[0-9]|4[0-9]|5[0-9]|\(?[2-9][0-9]{2}\)?)",
}
LABELERS = ("exact_form", "valid", "cue_before", "known_name", "alone")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
        F.lit(0), lambda a, d: a + d,
    )
    return total % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    """The check that goes with each kind's form."""
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    n = F.length(_digits(text))
    if kind == "card":
        return n.between(12, 19) & luhn(_digits(text))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str, exact: bool) -> Column:
    """Matches of a pattern with their place: ``kind, exact, start, end, match, before, after``.

    Splitting a text at the pattern gives the pieces between its matches, so
    their lengths add up to where each match lies.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("match"), F.split(text, pattern).alias("piece"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string,before:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"), F.right(pair["piece"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, step, lambda s: s["spans"])
    placed = F.transform(
        spans,
        lambda s: F.struct(F.lit(kind).alias("kind"), F.lit(exact).alias("exact"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), s["before"].alias("before")),
    )
    nothing = F.array().cast("array<struct<kind:string,exact:boolean,start:int,end:int,match:string,before:string>>")
    return F.when(text.rlike(SIGNS[kind]), placed).otherwise(nothing)


def _ballots(span: Column) -> Column:
    """One vote per labeler: 1 personal, 0 not, -1 no opinion."""

    def by_kind(test) -> Column:
        return reduce(lambda rest, kind: F.when(span["kind"] == kind, test(kind)).otherwise(rest), KINDS, F.lit(None).cast("int"))

    return F.concat_ws(
        ",",
        span["exact"].cast("int").cast("string"),
        by_kind(lambda k: _valid(k, span["match"]).cast("int")).cast("string"),
        by_kind(lambda k: F.when(span["before"].rlike(CUES[k]), 1).otherwise(-1)).cast("string"),
        by_kind(lambda k: F.when(span["match"].rlike(GAZETTEER[k]), 1).otherwise(-1)).cast("string"),
        F.when(span["before"].rlike(r"[0-9A-Za-z=_/.]$"), 0).otherwise(-1).cast("string"),
    )


def estimate_reliability(counts: dict[tuple[int, ...], int], passes: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data, for each pattern of votes.

    Expectation-maximisation over the counts of vote patterns, of which there
    are at most three to the power of the number of labelers. A labeler is
    taken to be right more often than not at the start.
    """
    prior, voters = 0.5, range(len(LABELERS))
    right = {v: {y: {b: 0.6 if b == y else 0.2 for b in (-1, 0, 1)} for y in (0, 1)} for v in voters}
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(passes):
        for votes in counts:
            odds = math.log(prior / (1 - prior)) + sum(math.log(right[v][1][votes[v]] / right[v][0][votes[v]]) for v in voters)
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        total = sum(counts.values())
        share = sum(n * belief[votes] for votes, n in counts.items())
        prior = min(0.95, max(0.05, (share + 1) / (total + 2)))
        for v in voters:
            for y, size in ((1, share), (0, total - share)):
                for b in (-1, 0, 1):
                    mine = sum(n * (belief[x] if y else 1 - belief[x]) for x, n in counts.items() if x[v] == b)
                    # two made-up spans on which the labeler is right keep the classes from changing places
                    right[v][y][b] = (mine + (2.0 if b == y else 0.5)) / (size + 3.0)
    return belief


def train_classifier(counts: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float], passes: int = 400) -> list[float]:
    """Weights of a logistic span classifier: one for each labeler's yes and no, then the bias."""
    weights = [0.0] * (2 * len(LABELERS) + 1)
    total = sum(counts.values()) or 1
    rows = [([float(b == 1) for b in x] + [float(b == 0) for b in x] + [1.0], n / total, belief[x]) for x, n in counts.items()]
    for _ in range(passes):
        slope = [0.001 * w for w in weights]
        for x, n, target in rows:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(x, weights))))))
            for i, value in enumerate(x):
                slope[i] += n * value * (p - target)
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """E-mail addresses, IP addresses, payment cards and phone numbers in every whole text.

    Candidates are exact forms and looser ones. Labelers vote on each: is it an
    exact form, does it pass the kind's check, does a cue word come before it,
    does it hold a known name or prefix, does it stand alone. Their
    reliabilities are estimated from all candidates without labels, and a
    classifier trained on the estimate decides on the looser forms. Exact forms
    that pass their check are always reported.

    Returns one row per input row: ``id_col, base`` and ``spans``, arrays of
    ``(kind, start, end)`` ordered by start and then kind as listed in
    ``KINDS``; places are in characters, the end exclusive. ``base`` has the
    exact forms only. A looser form that overlaps an exact one is left out.
    Null and empty texts have none. Other columns of ``docs`` are ignored.

    Built from DataFrame functions alone. The only thing that reaches the driver
    is the number of candidates per pattern of votes.
    """
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    text = F.col("text")
    found = F.concat(
        *(_matches(text, k, STRICT[k], True) for k in KINDS), *(_matches(text, k, p, False) for k, p in LOOSE.items())
    )
    found = saved(own.select("id", found.alias("found")), "candidates")
    voted = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["exact"].alias("exact"), s["start"].alias("start"), s["end"].alias("end"), _ballots(s).alias("votes")))
    voted = saved(found.select("id", voted.alias("found")), "votes")

    tally = voted.select(F.explode("found.votes").alias("votes")).groupBy("votes").count().collect()
    counts = {tuple(map(int, r.votes.split(","))): r["count"] for r in tally}
    weights = train_classifier(counts, estimate_reliability(counts)) if counts else [0.0]

    def score(votes: Column) -> Column:
        ballots, n = F.split(votes, ","), len(LABELERS)
        terms = [F.when(ballots[i] == "1", weights[i]).when(ballots[i] == "0", weights[n + i]).otherwise(0.0) for i in range(n)]
        return reduce(lambda a, b: a + b, terms, F.lit(weights[-1]))

    def is_base(s: Column) -> Column:
        return s["exact"] & (F.split(s["votes"], ",")[1] == "1")

    limit = math.log(min_score / (1 - min_score))
    base = F.filter("found", is_base)
    more = F.filter(
        "found",
        lambda s: ~s["exact"] & (score(s["votes"]) > limit) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    ) if counts else F.col("base")

    def ordered(spans: Column) -> Column:
        ranks = F.array(*(F.lit(k) for k in KINDS))
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    out = voted.withColumn("base", base)
    out = out.withColumn("more", more if counts else F.slice("base", 1, 0))
    return out.select(F.col("id").alias(id_col), ordered(F.col("base")).alias("base"), ordered(F.concat("base", "more")).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

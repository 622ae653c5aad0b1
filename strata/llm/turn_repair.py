"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What an edit costs. A kept turn is free; a turn that stays although it is cut off adds STUMP.
REROLE, DELETE, INSERT, STUMP = 3, 4, 3, 3
NEVER = 1 << 29
SPEAKER = {"u": "user", "a": "assistant"}
_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """First fault of each ``(role, text)`` turn: blank, duplicate (said before by the same role), truncated or none."""
    seen, faults = set(), []
    for role, text in turns:
        if not _VISIBLE.search(text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _plain_cost(speakers: list[str], drop: np.ndarray, stump: np.ndarray, fill_in: bool) -> int:
    """Cost of one pass that drops what must go, corrects speakers out of turn and closes with an answer.

    A speaker out of turn is renamed or, with ``fill_in``, gets the missing turn before.
    """
    cost, due = 0, "u"
    for speaker, gone, extra in zip(speakers, drop, stump):
        if gone:
            cost += DELETE
            continue
        cost += int(extra)
        if fill_in and speaker in SPEAKER:
            cost += (speaker != due) * INSERT
            due = speaker
        else:
            cost += (speaker != due) * REROLE
        due = "a" if due == "u" else "u"
    return cost + (due == "a") * INSERT


def cheapest_edits(speakers: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, int | None, str]]]:
    """Cheapest edits that turn a conversation into exchanges of user and assistant, after at most one system turn.

    ``speakers`` are the initials of the turns' roles. The turns are aligned
    with the pattern "ua", "uaua" and so on at every length that can still beat
    a plain repair: ``left[i, r]`` is the cost of making the last ``r`` turns of
    the pattern from turn ``i`` on, and as each turn too many or too few costs
    an edit, only a band around ``r = turns left`` is filled. Patterns of all
    lengths end alike, so they share the table. ``lead[i]`` is the cost from
    turn ``i`` on with a system turn still to come.

    Returns the cost and the edits in order, each with its initial (Delete,
    Insert, Keep, Rerole), the turn it uses and the speaker it leaves. Of
    equally cheap repairs the one whose initials sort first is taken.
    """
    n = len(speakers)
    drop = np.array([f in ("blank", "duplicate") for f in faults], bool)
    stump = np.array([STUMP if f == "truncated" else 0 for f in faults], np.int64)
    incumbent = min(_plain_cost(speakers, drop, stump, fill_in) for fill_in in (False, True))
    width = incumbent // min(INSERT, DELETE) + 1
    # column c of row i stands for r = n - i + c - width
    left = np.full((n + 1, 2 * width + 3), NEVER, np.int64)
    steps = INSERT * np.arange(2 * width + 1)
    left[n, width : 2 * width + 1] = steps[: width + 1]
    lead = [NEVER] * (n + 1)

    def answer_cost(i: int, speaker: str) -> int:
        return NEVER if drop[i] else int(stump[i]) + (speakers[i] != speaker) * REROLE

    for i in range(n - 1, -1, -1):
        r = n - i + np.arange(2 * width + 1) - width
        matched = left[i + 1, : 2 * width + 1] + np.where(r % 2, answer_cost(i, "a"), answer_cost(i, "u"))
        dropped = left[i + 1, 1 : 2 * width + 2] + DELETE
        best = np.where(r >= 0, np.minimum(np.where(r > 0, matched, NEVER), dropped), NEVER)
        left[i, : 2 * width + 1] = np.minimum(np.minimum.accumulate(best - steps) + steps, NEVER)
        lead[i] = lead[i + 1] + DELETE
        if speakers[i] == "s" and not drop[i]:
            lead[i] = min(lead[i], int(stump[i]) + min((int(left[i + 1, c]) for c in _even(n - i - 1, width) if n - i - 1 + c - width > 0), default=NEVER))

    def cost(i: int, r: int | None) -> int:
        if r is None:
            return lead[i]
        c = r - (n - i) + width
        return int(left[i, c]) if r >= 0 and 0 <= c <= 2 * width else NEVER

    def moves(i: int, r: int | None):
        """Edits possible at a place of the table: initial, cost, next place, turn used, speaker left."""
        if i < n:
            yield "D", DELETE, (i + 1, r), i, ""
        if r is None:
            if i < n and speakers[i] == "s" and not drop[i]:
                for c in _even(n - i - 1, width):
                    if n - i - 1 + c - width > 0:
                        yield "K", int(stump[i]), (i + 1, n - i - 1 + c - width), i, "s"
        elif r > 0:
            speaker = "a" if r % 2 else "u"
            yield "I", INSERT, (i, r - 1), None, speaker
            if i < n:
                yield "K" if speakers[i] == speaker else "R", answer_cost(i, speaker), (i + 1, r - 1), i, speaker

    starts = [(0, n + c - width) for c in _even(n, width)] + [(0, None)]
    total = min(cost(*s) for s in starts)
    places, edits = {s for s in starts if cost(*s) == total}, []
    while (n, 0) not in places:
        onward = [m for p in places for m in moves(*p) if m[1] + cost(*m[2]) == cost(*p)]
        first = min(m[0] for m in onward)
        taken = [m for m in onward if m[0] == first]
        places = {m[2] for m in taken}
        edits.append((first, *taken[0][3:]))
    return total, edits


def _even(turns_left: int, width: int) -> range:
    """Columns of a table row that stand for whole exchanges."""
    return range((turns_left - width) % 2, 2 * width + 1, 2)


def repair(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults, cheapest repair and repaired messages of one conversation of ``(turn, role, text)`` rows in order."""
    said = [(role or "", text or "") for _, role, text in turns]
    numbers = [turn for turn, _, _ in turns if turn is not None]
    faults = turn_faults(said)
    speakers = [role[:1] for role, _ in said]
    cost, edits = cheapest_edits(speakers, faults)
    repaired = []
    for kind, at, speaker in edits:
        if kind == "K":
            repaired.append(said[at])
        elif kind != "D":
            repaired.append((SPEAKER[speaker], "" if at is None else said[at][1]))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
        "cost": cost,
        "audit": "".join(kind for kind, _, _ in edits),
        "repaired": repaired,
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conversation, turn, role, text``; other columns are
    ignored. Turns are read in the order of ``turn`` (null first; ties by role,
    then text). A null role or text counts as empty, an empty text as blank,
    and rows with a null conversation form a conversation of their own. An
    empty table gives an empty result.

    Returns ``conversation``, the missing turn numbers (``gaps``), the turns by
    their first fault (``blank``, ``duplicate``, ``truncated``), the
    neighbouring turns whose roles cannot follow each other (``illegal``), the
    ``cost`` and ``audit`` (initials of the edits) of the repair, and
    ``repaired``, its messages as ``(role, text)``.

    A conversation is one row of the result, so its turns meet in one task. The
    work for one grows with its length times the edits it needs.
    """
    shape = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"

    @F.udf(shape, useArrow=True)
    def mend(rows):
        return repair([tuple(r) for r in rows])

    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conversation").agg(rows.alias("rows")).select("conversation", mend("rows").alias("made")).select("conversation", "made.*")

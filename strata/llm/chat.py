"""Chat transcripts from event logs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is written as <|start|>ROLE<|text|>TEXT<|end|>.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

# Strings that steer this template or common chat models. Inside roles and texts a
# backslash after the first character takes their force away; one more is
# added where there are some already, so removing one gives the text back.
CONTROL = [START, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_TAILS = "|".join(sorted((re.escape(c[1:]) for c in CONTROL), key=len, reverse=True))
_LIVE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_TAMED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return _LIVE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _TAMED.sub(r"\1\2", text)


def fold_events(events: list[tuple]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages of one conversation from its events in order.

    An event is ``(message, kind, role, text)``. ``delta`` adds text to a
    message and starts it if it is new, ``edit`` replaces the message's text,
    and ``regenerate`` empties the message, takes back all messages that
    started after it, and awaits new deltas. Other kinds count as ``delta``.
    """
    messages: dict = {}
    for message, kind, role, text in events:
        if kind == "regenerate" and message in messages:
            started = list(messages)
            for later in started[started.index(message) + 1 :]:
                del messages[later]
        first_role, parts = messages.setdefault(message, (role or "", []))
        if kind in ("edit", "regenerate"):
            parts.clear()
        parts.append(text or "")
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]], learn_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The transcript, and where in it the texts to learn from lie (start and end, in characters)."""
    parts, mask, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == learn_role:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse(transcript: str) -> list[tuple[str, str]]:
    """The messages that ``render`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(transcript)]


def format_conversations(events: DataFrame) -> DataFrame:
    """One transcript for each conversation of an event log.

    ``events`` has ``conversation, seq, message, kind, role, text``: events are
    applied in the order of ``seq`` (ties by message, kind, role and text, null
    first), as ``fold_events`` says. Null roles and texts count as empty; rows
    with a null conversation form a conversation of their own; other columns
    are ignored. An empty log gives an empty result.

    Returns ``conversation, formatted, loss_spans``; a span is ``(start, end)``
    in characters and covers the text of one assistant message.

    A conversation is one row of the result, so its events meet in one task;
    conversations are independent, and only they are shuffled.
    """
    columns = ("seq", "message", "kind", "role", "text")
    logs = events.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("log"))

    @F.udf("formatted string, loss_spans array<struct<start:long,end:long>>", useArrow=True)
    def transcript(log):
        return render(fold_events([tuple(e)[1:] for e in log]))

    made = logs.select("conversation", transcript("log").alias("made"))
    return made.select("conversation", "made.*")


def read_back(formatted: Column, loss_spans: Column) -> Column:
    """Messages and learned texts read back from a transcript: ``messages`` (role, text) and ``learned`` (text)."""

    @F.udf("messages array<struct<role:string,text:string>>, learned array<string>", useArrow=True)
    def read(transcript, spans):
        return parse(transcript), [unescape(transcript[s[0] : s[1]]) for s in spans]

    return read(formatted, loss_spans)


def transcript_digest(conversations: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what ``format_conversations`` wrote, read back from its transcripts."""
    back = conversations.withColumn("back", read_back(F.col("formatted"), F.col("loss_spans")))
    turns = F.transform("back.messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n")))
    learned = F.array_join("back.learned", "")
    return back.select(
        F.col("conversation").alias("conv_id"),
        F.size("back.messages").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

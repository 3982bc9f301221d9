"""Turn reply trees into training conversations.

Messages answer one another, so a discussion is a tree. Every path from its
first message to a leaf is a possible conversation. Paths are ranked by the
total score of their messages, and each chosen path is formatted as one text
with the passages marked that a model should learn to write.

Paths are found by joining the reply table with itself: each pass doubles the
distance that a link spans, so a path of n messages takes log2(n) passes.
Only ids and scores take part in these joins; texts are brought together once,
by conversation. A conversation's messages must fit in one task, as its
formatted text is one value.

A turn is written ``<|turn|>role<|text|>words<|end|>``. A text may hold such
marks itself: every ``<|`` in it gets a backslash in between, and ``<\\|`` one
more, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _MARK.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def write_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and start and end (in code points) of each text that a model learns to write."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        opening, body = f"{_TURN}{escape(role)}{_TEXT}", escape(text)
        if role == learned:
            starts.append(at + len(opening))
            ends.append(at + len(opening) + len(body))
        parts += (opening, body, _END)
        at += len(opening) + len(body) + len(_END)
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = [turn.removeprefix(_TURN).partition(_TEXT) for turn in formatted.split(_END)[:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def branches(links: DataFrame, keep: int | None = 1) -> DataFrame:
    """The best ``keep`` root-to-leaf paths of each tree (None: all): (conv_id, branch, path).

    ``links`` has conv_id, message, parent and score; ``branch`` counts from 1
    for the highest total score, ties by leaf id; ``path`` lists message ids
    from the root. A null score counts 0. A parent that is null or missing
    makes a message a root. Messages that answer each other in a circle have
    no root and are left out. Rows that repeat a message count once, with the
    smallest parent.
    """
    key = ["conv_id", "message"]
    own = links.groupBy(*key).agg(F.min(F.struct("parent", "score")).alias("x")).select(*key, "x.parent", "x.score")
    there = own.select("conv_id", F.col("message").alias("parent"), F.lit(True).alias("there"))
    first = own.join(there, ["conv_id", "parent"], "left").select(
        *key, F.when(F.col("there"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0)).cast("double").alias("total")
    )
    spans = [cut_lineage(first)]
    most_passes = spans[0].count().bit_length()
    # Each pass takes up only the messages that have not reached their root yet.
    while len(spans) <= most_passes and not spans[-1].where("up IS NOT NULL").isEmpty():
        reached = reduce(DataFrame.union, [s.where("up IS NULL") for s in spans[:-1]], spans[-1])
        beyond = reached.select("conv_id", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        longer = spans[-1].where("up IS NOT NULL").join(beyond, ["conv_id", "up"])
        spans.append(cut_lineage(longer.select(*key, F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))))

    answered = own.select("conv_id", F.col("parent").alias("message"))
    rooted = reduce(DataFrame.union, [s.where("up IS NULL") for s in spans])
    leaves = rooted.join(answered, key, "left_anti")
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("total"), "message"))
    chosen = leaves.withColumn("branch", nth)
    chosen = chosen if keep is None else chosen.where(F.col("branch") <= keep)

    steps = chosen.select("conv_id", "branch", "message", F.lit(0).alias("back"))
    for k, span in enumerate(spans[:-1]):
        up = span.where("up IS NOT NULL").select("conv_id", "message", "up")
        further = steps.join(up, key).select("conv_id", "branch", F.col("up").alias("message"), (F.col("back") + (1 << k)).alias("back"))
        steps = cut_lineage(steps.union(further))
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "message")))
    return steps.groupBy("conv_id", "branch").agg(in_order.alias("steps")).select("conv_id", "branch", F.col("steps.message").alias("path"))


def _formatted(path: pd.Series, ids: pd.Series, roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    rows = []
    for own, *columns in zip(path, ids, roles, texts, strict=True):
        turns = {i: (role, text) for i, role, text in zip(*columns, strict=True)}
        rows.append(write_turns([turns[i] for i in own]))
    return pd.DataFrame(rows, columns=["formatted", "loss_starts", "loss_ends"])


def format_branches(links: DataFrame, texts: DataFrame, keep: int | None = 1) -> DataFrame:
    """(conv_id, branch, formatted, loss_starts, loss_ends) for the chosen paths of each tree.

    ``texts`` has conv_id, message, role and text, once for each message of
    ``links``; a null role or text is empty.
    """
    told = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    together = texts.groupBy("conv_id").agg(F.collect_list(told).alias("told"))
    found = branches(links, keep).join(together, "conv_id")
    write = F.pandas_udf(_formatted, "formatted string, loss_starts array<int>, loss_ends array<int>")
    written = write.asNondeterministic()("path", F.col("told.message"), F.col("told.role"), F.col("told.text"))
    return found.select("conv_id", "branch", written.alias("w")).select("conv_id", "branch", "w.*")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations without branches (conv_id, turn, role, text): each turn answers the one before.

    Turns with one number are ordered by role and text; repeated rows are
    turns of their own. A null turn comes first. Turns with a null conv_id
    are one conversation.
    """
    turns = turns.withColumn("conv_id", F.struct("conv_id"))  # equal in joins even where the id is null
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    texts = turns.select("conv_id", nth.alias("message"), "role", "text")
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    numbered = lengths.select("conv_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("message"))
    links = numbered.select("conv_id", "message", (F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"))
    return format_branches(links, texts).withColumn("conv_id", F.col("conv_id.conv_id"))


def _summary(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(formatted, starts, ends, strict=True):
        turns = read_turns(text)
        told = "".join(f"{role}\n{said}\n" for role, said in turns)
        learned = "".join(unescape(text[i:j]) for i, j in zip(a, b, strict=True))
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (told, learned)]
        rows.append((len(turns), sha[0], len(learned), sha[1], len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def summarize(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of formatted conversations, read back from them: counts and SHA-256 digests."""
    kinds = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    read = F.pandas_udf(_summary, kinds).asNondeterministic()("formatted", "loss_starts", "loss_ends")
    return conversations.select("conv_id", read.alias("s")).select("conv_id", "s.*")

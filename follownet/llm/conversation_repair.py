"""Repair the order of turns in conversations at the least cost.

A repaired conversation is empty, or pairs of a user's and an assistant's turn, with
a system turn before them if need be.  Each turn can be kept, given another role or
deleted, and turns without text can be inserted.  The turns are aligned with every
target string of the grammar whose length can still beat the best cost so far, by
Wagner-Fischer alignment within the band of cells that this cost allows.  Among equally cheap
alignments, the one with the first audit in ASCII order wins; an audit lists the
edits' initials in order.

For the alignment a turn is one letter: who speaks, and what is wrong with it.
Conversations with the same letters share one result.  A long conversation is
aligned in pieces, from every state of the grammar to every other, and the pieces
are put together from the end, so the time grows in proportion to its length.
The texts themselves cross the network once, in order, and are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from follownet.llm.tables import stored

NOT_BLANK = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
PIECE = 32
# Letters of a turn: initial of its role (x: other), in capitals if truncated; "-" if it has to go.
NOTHING_YET, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING_YET: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
EDITS = StructType([StructField("cost", LongType()), StructField("audit", StringType())])
Alignment = tuple[int, str]


def _align(turns: str, target: str, most: float) -> Alignment | None:
    """Cheapest edits that turn ``turns`` into ``target`` for at most ``most``, first in ASCII order."""
    n, m = len(turns), len(target)

    def rest(i: int, j: int) -> int:
        surplus = (n - i) - (m - j)
        return DELETE * surplus if surplus > 0 else -INSERT * surplus

    best: dict[tuple[int, int], Alignment] = {(n, m): (0, "")}
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            # What lies before the cell and after it costs at least the difference in length.
            before = DELETE * (i - j) if i > j else INSERT * (j - i)
            if (i, j) == (n, m) or before + rest(i, j) > most:
                continue
            found = []
            if i < n and (i + 1, j) in best:
                cost, audit = best[i + 1, j]
                found.append((cost + DELETE, "D" + audit))
            if j < m and target[j] != "s" and (i, j + 1) in best:
                cost, audit = best[i, j + 1]
                found.append((cost + INSERT, "I" + audit))
            if i < n and j < m and turns[i] != "-" and (i + 1, j + 1) in best:
                cost, audit = best[i + 1, j + 1]
                cost += TRUNCATED if turns[i].isupper() else 0
                if turns[i].lower() == target[j]:
                    found.append((cost, "K" + audit))
                elif target[j] != "s":
                    found.append((cost + REROLE, "R" + audit))
            if found:
                best[i, j] = min(found)
    found = best.get((0, 0))
    return found if found and found[0] <= most else None


def _targets(state: int, length: int) -> list[tuple[str, int]]:
    """The grammar's strings of a length from ``state`` on, and the state after each."""
    if not length:
        return [("", state)]
    first = NEXT_ROLE[state]
    text = ((first + ("a" if first == "u" else "u")) * length)[:length]
    out = [(text, USER if text[-1] == "u" else ASSISTANT)]
    if state == NOTHING_YET:
        rest = ("ua" * length)[:length - 1]
        out.append(("s" + rest, SYSTEM if not rest else USER if rest[-1] == "u" else ASSISTANT))
    return out


@lru_cache(maxsize=50_000)
def _piece(turns: str, state: int) -> dict[int, Alignment]:
    """The best alignment of a piece from ``state`` to every state that it can reach."""
    best: dict[int, Alignment] = {}
    n = len(turns)
    for away in range(n + 3):
        for length in {n - away, n + away}:
            if length < 0:
                continue
            least = DELETE * (n - length) if length < n else INSERT * (length - n)
            for target, after in _targets(state, length):
                most = best[after][0] if after in best else float("inf")
                if least <= most and (found := _align(turns, target, most)):
                    best[after] = min(best.get(after, found), found)
    return best


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> Alignment:
    """``(cost, audit)`` of a conversation given as one letter per turn."""
    after: dict[int, Alignment] = {NOTHING_YET: (0, ""), ASSISTANT: (0, "")}
    for start in range((len(turns) - 1) // PIECE * PIECE, -1, -PIECE):
        before = {}
        for state in range(4):
            joined = [(cost + after[end][0], audit + after[end][1])
                      for end, (cost, audit) in _piece(turns[start:start + PIECE], state).items() if end in after]
            if joined:
                before[state] = min(joined)
        after = before
    return after[NOTHING_YET]


@F.pandas_udf(EDITS)
def _edits(turns: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(t) for t in turns]
    return pd.DataFrame({"cost": np.array([c for c, _ in found], dtype="int64"), "audit": np.array([a for _, a in found], dtype=object)})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each repaired conversation, whose audit comes before its turns; holds one batch at a time."""
    conversation, audit, at, lines, speaker, digest = None, "", 0, 0, "user", None

    def add(role: str, text: str) -> None:
        nonlocal lines, speaker
        digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        lines += 1
        speaker = "assistant" if role.startswith("u") else "user"

    def inserted() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            add(speaker, "")
            at += 1

    for batch in batches:
        ids, digests = [], []
        for key, edits, role, text in zip(batch["conv"], batch["audit"], batch["role"], batch["text"], strict=True):
            if edits is not None:
                if digest is not None:
                    ids.append(conversation)
                    digests.append(digest.hexdigest())
                conversation, audit, at, lines, speaker, digest = key, edits, 0, 0, "user", hashlib.sha256()
                inserted()
                continue
            if audit[at] != "D":
                add(role if audit[at] == "K" else speaker, text)
            at += 1
            inserted()
        yield pd.DataFrame({"conv": np.array(ids, dtype="int64"), "repaired_sha256": np.array(digests, dtype=object)})
    if digest is not None:
        yield pd.DataFrame({"conv": [conversation], "repaired_sha256": [digest.hexdigest()]})


def _letter(role: Column, gone: Column, truncated: Column) -> Column:
    initial = F.substring(role, 1, 1)
    who = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(gone, "-").when(truncated, F.upper(who)).otherwise(who)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text per conversation.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by ``turn``, nulls first,
    then by role and text; a null role or text counts as one space.  A turn's first fault counts:
    ``blank`` without a visible character, ``duplicate`` of an earlier turn's role and
    text, or ``truncated`` without a mark at its end.  Blank turns and duplicates have to be deleted;
    truncated ones may stay at a cost.  ``gaps`` counts missing turn numbers and ``illegal`` neighbours
    whose roles must not follow each other.  Rows without a ``conv_id`` form one
    conversation.  Other columns are ignored; an empty table gives an empty result.
    """
    clean = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = Window.partitionBy("conv_id", "said").orderBy("at")
    blank = ~F.col("text").rlike(NOT_BLANK)
    again = F.row_number().over(said) > 1
    rows = stored(clean.withColumn("said", F.sha2(F.concat_ws(":", F.char_length("role").cast("string"), "role", "text"), 256))
                  .withColumn("at", F.row_number().over(order))
                  .select("*", blank.alias("blank"), (~blank & again).alias("duplicate"),
                          (~blank & ~again & ~F.col("text").rlike(SENTENCE_END)).alias("truncated")).drop("said"), "conversation-turns")
    letters = F.struct("at", _letter(F.col("role"), F.col("blank") | F.col("duplicate"), F.col("truncated")).alias("letter"),
                       F.substring("role", 1, 1).alias("initial"))
    gathered = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(letters)).alias("letters"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    initials = F.transform("letters", lambda t: t["initial"])
    pairs = F.zip_with(F.slice(initials, 1, F.size("letters") - 1), F.slice(initials, 2, F.size("letters")), lambda a, b: F.concat(a, b))
    report = stored(gathered.select(
        F.monotonically_increasing_id().alias("conv"), "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join(F.transform("letters", lambda t: t["letter"]), "").alias("turns"))
        .withColumn("edits", _edits("turns")).select("*", "edits.cost", "edits.audit").drop("turns", "edits"), "conversation-repairs")
    keys = report.select("conv", F.col("conv_id").alias("key"))
    lines = (rows.join(keys, F.col("conv_id").eqNullSafe(F.col("key"))).select("conv", "at", F.lit(None).cast("string").alias("audit"), "role", "text")
             .unionByName(report.select("conv", F.lit(0).alias("at"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))))
    digests = (lines.repartition("conv").sortWithinPartitions("conv", "at").select("conv", "audit", "role", "text")
               .mapInPandas(_digests, "conv long, repaired_sha256 string"))
    return report.join(digests, "conv").drop("conv")

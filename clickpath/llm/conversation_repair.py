"""Repair conversations with missing, repeated, cut or misattributed turns at the least cost.

A repaired conversation is empty or has an optional system turn and then user and assistant
turns in alternation, the last by the assistant. The cheapest edits come from a Viterbi
search backwards over four states. Its costs of being in each state matter only by their
differences, and these soon stop depending on what follows. So a long conversation is cut
into pieces that are searched at the same time, from guessed costs. Passes that mend the
guesses start again from the costs that other pieces turned out to have, and stop where a
search differs from the guessed one only by a constant.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from clickpath.llm.digests import content_digest
from clickpath.llm.tables import stored

PIECE_BITS = 16  # pieces lie within 65,536 consecutive turns of the whole table
SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1  # costs; a kept turn is free, a cut one that stays costs CUT more

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = (2, 2, 3, 2)  # the state after the user or assistant turn that may come next
KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}  # where a turn can stay as it is
SPEAKER = {2: "user", 3: "assistant"}
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]
END: Costs = (0, 2 * INSERT, INSERT, 0)  # cost of ending in each state


@cache
def _before(after: Costs, initial: str, fault: str) -> Costs:
    """Cost from each state before a turn, given the costs after it."""
    costs = [DELETE + cost for cost in after]
    if fault not in "bd":
        cut = CUT * (fault == "t")
        for state in range(4):
            stay = KEEP.get(initial, {}).get(state)
            options = [REROLE + cut + after[NEXT[state]]] + ([] if stay is None else [cut + after[stay]])
            costs[state] = min(costs[state], *options)
    for _ in range(2):  # at most two turns are worth inserting at one place
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _step(after: Costs, initial: str, fault: str) -> tuple[Costs, int]:
    """The costs before a turn as differences from the least, and the least."""
    costs = _before(after, initial, fault)
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _edits(after: Costs, initial: str, fault: str, state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The first of the cheapest edits at a turn with the roles they give, and the next state."""
    costs, edits = _before(after, initial, fault), []
    while costs[state] != DELETE + after[state]:
        following = NEXT[state]
        if costs[state] == INSERT + costs[following]:
            edits.append(("I", SPEAKER[following]))
            state = following
            continue
        stay = KEEP.get(initial, {}).get(state)
        if stay is not None and costs[state] == CUT * (fault == "t") + after[stay]:
            return (*edits, ("K", None)), stay
        return (*edits, ("R", SPEAKER[following])), following
    return (*edits, ("D", None)), state


def search_back(initials: str, faults: str, after: Costs, guess: tuple[Costs, int] | None = None) -> tuple[Costs, int]:
    """Costs before a piece as differences from the least, and the least, given those after it.

    ``guess`` is the result for ``END``. Where both searches differ only by a constant,
    the rest is known from it.
    """
    total, guessed, ahead = 0, END, 0
    for turn in zip(reversed(initials), reversed(faults), strict=True):
        if guess and after == guessed:
            return guess[0], guess[1] + total - ahead
        after, least = _step(after, *turn)
        total += least
        if guess:
            guessed, least = _step(guessed, *turn)
            ahead += least
    return after, total


def trace(initials: str, faults: str, after: Costs, state: int) -> tuple[list[tuple[tuple[str, str | None], ...]], int]:
    """The edits at each turn of a piece from ``state`` on, and the state after it."""
    behind = []
    for turn in zip(reversed(initials), reversed(faults), strict=True):
        behind.append(after)
        after, _ = _step(after, *turn)
    edits = []
    for turn in zip(initials, faults, strict=True):
        step, state = _edits(behind.pop(), *turn, state)
        edits.append(step)
    return edits, state


def _turns_in_order(turns: DataFrame) -> DataFrame:
    """All turns with a position that rises within each conversation, stored."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", *text)
    ordered = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ordered.withColumn("position", F.monotonically_increasing_id()), "ordered-turns")


def _pieces(turns: DataFrame) -> DataFrame:
    """One row per conversation and stretch of positions: role initials and faults, a letter per turn."""
    said = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    marked = turns.select(
        "conv_id",
        "position",
        content_digest(F.col("role"), F.col("text")).alias("content"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(said == "", "b").when(F.substring(said, -1, 1).isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
    )
    first = marked.groupBy("conv_id", "content").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") == "b") | F.col("first"), F.col("fault")).otherwise("d")
    rows = marked.join(first, "position", "left").groupBy("conv_id", F.shiftright("position", PIECE_BITS).alias("piece"))
    letters = rows.agg(F.array_sort(F.collect_list(F.struct("position", "initial", fault.alias("fault")))).alias("t"))
    return letters.select(
        "conv_id", "piece", F.col("t")[0]["position"].alias("start"), F.array_join("t.initial", "").alias("initials"), F.array_join("t.fault", "").alias("faults")
    )


_COSTS = ArrayType(IntegerType())


def _tried(pieces: DataFrame, vectors: list[Costs]) -> DataFrame:
    """The pieces searched from each of the given costs after them."""
    result = ArrayType(StructType([StructField("after", _COSTS), StructField("before", _COSTS), StructField("least", LongType())]))

    @F.udf(result, useArrow=False)
    def search(initials: str, faults: str, before: list[int] | None, least: int | None) -> list[tuple]:
        guess = None if before is None else (tuple(before), least)
        return [(after, *search_back(initials, faults, after, guess)) for after in vectors]

    guess = ("guessed", "guessed_least") if "guessed" in pieces.columns else (F.lit(None), F.lit(None))
    return pieces.select("conv_id", "piece", F.explode(search("initials", "faults", *guess)).alias("r")).select("conv_id", "piece", "r.*")


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """For each piece of a conversation with several: costs after it, state and role initial before it.

    Every piece is tried with all cost differences that any piece has, so the number of
    passes is bounded by the number of different ones (a few dozen), however many pieces
    there are.
    """
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1").select("conv_id")
    pieces = stored(pieces.join(several, "conv_id"), "split-conversations")
    tried, fresh, known = [stored(_tried(pieces, [END]), "guessed-costs")], [END], {END}
    guesses = tried[0].select("conv_id", "piece", F.col("before").alias("guessed"), F.col("least").alias("guessed_least"))
    guessed = pieces.join(guesses, ["conv_id", "piece"])
    while True:
        seen = {tuple(r.before) for r in tried[-1].select("before").distinct().collect()}  # few, as costs of states differ by 4 at most
        fresh = sorted(seen - known)
        if not fresh:
            break
        known |= seen
        tried.append(stored(_tried(guessed, fresh), "mended-costs"))
    costs = tried[0]
    for more in tried[1:]:
        costs = costs.union(more)

    def last_first(rows: pd.DataFrame) -> pd.DataFrame:
        """Follow the costs from the end of a conversation to its start."""
        before = {(piece, tuple(after)): tuple(costs) for piece, after, costs in zip(rows.piece, rows.after, rows.before, strict=True)}
        after, found = END, []
        for piece in sorted(set(rows.piece), reverse=True):
            found.append((rows.conv_id.iloc[0], piece, list(after)))
            after = before[piece, after]
        return pd.DataFrame(found, columns=["conv_id", "piece", "after"])

    kind = pieces.schema["conv_id"].dataType
    key = [StructField("conv_id", kind), StructField("piece", LongType())]
    afters = costs.groupBy("conv_id").applyInPandas(last_first, StructType([*key, StructField("after", _COSTS)]))

    @F.udf(_COSTS, useArrow=False)
    def routes(initials: str, faults: str, after: list[int]) -> list[int]:
        return [trace(initials, faults, tuple(after), state)[1] for state in range(4)]

    def first_first(rows: pd.DataFrame) -> pd.DataFrame:
        """Follow the states from the start of a conversation to its end."""
        state, previous, found = 0, "", []
        for r in rows.sort_values("piece").itertuples():
            found.append((r.conv_id, r.piece, list(r.after), state, previous, r.piece == rows.piece.max()))
            state, previous = int(r.routes[state]), r.final
        return pd.DataFrame(found, columns=["conv_id", "piece", "after", "state", "previous", "last"])

    routed = pieces.join(afters, ["conv_id", "piece"]).select(
        "conv_id", "piece", "after", routes("initials", "faults", "after").alias("routes"), F.substring("initials", -1, 1).alias("final")
    )
    schema = StructType([*key, StructField("after", _COSTS)]).add("state", "integer").add("previous", "string").add("last", "boolean")
    return routed.groupBy("conv_id").applyInPandas(first_first, schema)


def _edited(pieces: DataFrame) -> DataFrame:
    """Each piece with its cheapest edits, their cost and its number of illegal changes of role."""
    edit = StructType().add("position", "long").add("edit", "string").add("role", "string")
    price = {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}

    @F.udf(StructType().add("illegal", "long").add("cost", "long").add("edits", ArrayType(edit)), useArrow=False)
    def edited(start: int, initials: str, faults: str, after: list[int] | None, state: int | None, previous: str | None, last: bool | None) -> tuple:
        steps, final = trace(initials, faults, tuple(after or END), state or 0)
        edits = [(start + i, *edit) for i, step in enumerate(steps) for edit in step]
        while last is not False and final in (1, 2):
            final = NEXT[final]
            edits.append((start + len(initials) - 1, "I", SPEAKER[final]))
        cut = sum(fault == "t" and step[-1][0] != "D" for fault, step in zip(faults, steps, strict=True))
        roles = (previous or "") + initials
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:], strict=False))
        return illegal, CUT * cut + sum(price[kind] for _, kind, _ in edits), edits

    joined = pieces.join(_joined_pieces(pieces), ["conv_id", "piece"], "left")
    result = edited("start", "initials", "faults", "after", "state", "previous", "last")
    return joined.select("conv_id", "piece", "faults", result.alias("r")).select("conv_id", "piece", "faults", "r.*")


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how to mend it, and the mended turns.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; further
    columns are ignored. ``ids`` may list conversations (``conv_id``) of which no turn is left.
    Turns are blank without any visible character, duplicates if an earlier turn of the
    conversation has the same role and text, and cut off if they end without ``.``, ``!`` or
    ``?``; only the first fault of a turn counts. Edits are K (keep), R (give it to the user
    or the assistant, cost 2), D (delete, 3) and I (insert an empty turn, 2). Blank turns and
    duplicates must go; cut ones that stay cost 1 more. Of the cheapest series of edits the
    alphabetically first is taken.

    The first table has one row per conversation: ``gaps`` (missing numbers between the least
    and the greatest ``turn``), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbouring turns that cannot follow each other), ``cost`` and ``audit`` (a letter per
    edit). The second has the repaired turns: ``conv_id``, ``place`` (rises within the
    conversation), ``role`` and ``text``.

    Null roles and texts count as empty. Turns are ordered by ``turn`` (nulls first), role and
    text. Rows without ``conv_id`` are left out. Without turns all figures are 0.
    """
    turns = _turns_in_order(turns)
    edited = stored(_edited(stored(_pieces(turns), "conversation-pieces")), "edited-conversations")

    def faults(letter: str) -> Column:
        return F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter)))).cast("long")

    audit = F.array_sort(F.collect_list(F.struct("piece", F.array_join("edits.edit", "").alias("audit"))))
    found = edited.groupBy("conv_id").agg(
        faults("b").alias("blank"),
        faults("d").alias("duplicate"),
        faults("t").alias("truncated"),
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(audit["audit"], "").alias("audit"),
    )
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"))
    every = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.filter("conv_id is not null").select("conv_id"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    summary = every.distinct().join(gaps, "conv_id", "left").join(found, "conv_id", "left").fillna(0, counts).fillna("", ["audit"]).select("conv_id", *counts, "audit")

    steps = edited.select("conv_id", F.posexplode("edits").alias("step", "e")).select("step", "e.*").filter("edit <> 'D'")
    own = F.col("edit") != "I"
    repaired = turns.select("conv_id", "position", F.col("role").alias("old"), "text").join(steps, "position")
    return summary, repaired.select(
        "conv_id", F.struct("position", "step").alias("place"), F.coalesce("role", "old").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text")
    )

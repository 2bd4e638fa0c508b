"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation alternates user and assistant turns, ends with an assistant
turn and may open with a system turn. The cheapest edits that make one are found
from its end: the cost of the rest, for each row and each state of the dialogue.
Many sets of edits may cost the same; the one whose initials sort first is taken.
To find it, the nodes that cheapest edits link are ranked by their least next
edit, then by the least two, four, eight and so on, each time through the ranks
and the targets of the step before. All steps of all conversations of a batch
are then read at once through doubled pointers.

A turn's first fault counts: blank (white space only), duplicate (its role and text
stood earlier in the conversation), truncated (it doesn't end with a full stop,
question or exclamation mark). Null roles and texts count as one space. Turns
stand by number, null ones first, those of one number by role and text. One
task handles a whole conversation, which must fit into a row. An empty table
gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
ROLES = ("assistant", "user")
_NEVER = 1 << 40
_EDITS = "struct<cost:long,edits:array<struct<edit:string,role:string,turn:int>>>"


@dataclass(frozen=True)
class Dialogue:
    """The orders of role initials that are sound, as moves between states, and what edits cost."""

    moves: tuple[dict[str, int], ...] = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
    ends: tuple[int, ...] = (0, 3)
    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def edits(self, state: int, initial: str, faulty: bool, truncated: bool) -> list[tuple[int, str, str | None, int]]:
        """``(cost, edit, new role, next state)`` of all that can be done with a turn."""
        found = [(self.delete, DELETE, None, state)]
        if not faulty:
            left = self.truncated * truncated
            if initial in self.moves[state]:
                found.append((left, KEEP, None, self.moves[state][initial]))
            found += [(self.rerole + left, REROLE, role, self.moves[state][role[0]]) for role in ROLES if role[0] in self.moves[state]]
        return found

    def inserts(self, state: int) -> list[tuple[int, str, str | None, int]]:
        return [(self.insert, INSERT, role, self.moves[state][role[0]]) for role in ROLES if role[0] in self.moves[state]]


def _cheapest(dialogue: Dialogue, turns: list[str], first: int, arcs: list) -> int:
    """Append each node's cheapest edits ``(edit, role, target)`` to ``arcs``; nodes are states before each turn and at the end.

    ``turns`` hold the role's initial and ``-`` for a turn to delete, ``~`` for a truncated one. Returns the cost.
    """
    states = range(len(dialogue.moves))
    after, own = None, []
    for at in range(len(turns), -1, -1):
        ways = [dialogue.inserts(s) for s in states]
        if after is None:
            cost = [0 if s in dialogue.ends else _NEVER for s in states]
        else:
            taken = [dialogue.edits(s, turns[at][:1], turns[at][1:] == "-", turns[at][1:] == "~") for s in states]
            cost = [min(c + after[t] for c, _, _, t in taken[s]) for s in states]
        for _ in states:
            cost = [min([cost[s], *(c + cost[t] for c, _, _, t in ways[s])]) for s in states]
        here = first + at * len(states)
        row = [[(e, r, here + t) for c, e, r, t in ways[s] if c + cost[t] == cost[s]] for s in states]
        if after is not None:
            for s in states:
                row[s] += [(e, r, here + len(states) + t) for c, e, r, t in taken[s] if c + after[t] == cost[s]]
        own.append(row)
        after = cost
    for row in reversed(own):
        arcs += row
    return after[0]


def rank_by_edits(arcs: list[list[tuple[str, str | None, int]]], states: int, longest: int) -> np.ndarray:
    """Rank nodes by the initials of their least way to the end.

    Ways that agree so far have used up the same turns, so the nodes they reach
    are states of one turn: a mask holds them.
    """
    n = len(arcs)
    least = [min((a[0] for a in own), default="") for own in arcs]
    rank = np.unique(np.array(least), return_inverse=True)[1].astype(np.int64)
    row, mask = np.arange(n) // states * states, 1 << np.arange(n) % states
    for v, own in enumerate(arcs):
        if own:
            targets = [t for e, _, t in own if e == least[v]]
            row[v], mask[v] = targets[0] // states * states, sum({1 << t % states for t in targets})
    length = 1
    while length < longest:
        next_rank = np.full(n, n, np.int64)
        for s in range(states):
            some = mask >> s & 1 == 1
            next_rank[some] = np.minimum(next_rank[some], rank[row[some] + s])
        next_row, next_mask = row.copy(), np.zeros_like(mask)
        for s in range(states):
            some = np.flatnonzero(mask >> s & 1 == 1)
            some = some[rank[row[some] + s] == next_rank[some]]
            next_row[some] = row[row[some] + s]
            next_mask[some] |= mask[row[some] + s]
        rank = np.unique(rank * (n + 1) + next_rank, return_inverse=True)[1].astype(np.int64)
        row, mask, length = next_row, next_mask, 2 * length
    return rank


def least_edits(conversations: list[list[str]], dialogue: Dialogue = Dialogue()) -> tuple[list[int], list[list[tuple[str, str | None, int | None]]]]:
    """For each conversation the least cost and the edits ``(edit, new role, turn)``, the first in order of their initials."""
    states, arcs, starts, costs = len(dialogue.moves), [], [], []
    for turns in conversations:
        starts.append(len(arcs))
        costs.append(_cheapest(dialogue, turns, len(arcs), arcs))
    if not arcs:
        return [], []
    # Between two turns no state is passed twice.
    longest = max(map(len, conversations)) * (states + 1) + states
    rank = rank_by_edits(arcs, states, longest)
    best = [min(own, key=lambda a: (a[0], rank[a[2]], a[1] or ""), default=None) for own in arcs]
    jumps = [np.array([v if a is None else a[2] for v, a in enumerate(best)])]
    steps = (jumps[0] != np.arange(len(arcs))).astype(np.int64)
    while 1 << len(jumps) <= longest:
        steps = steps + steps[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    steps = (steps + steps[jumps[-1]])[starts]
    node = np.repeat(starts, steps)
    step = np.arange(len(node)) - np.repeat(np.cumsum(steps) - steps, steps)
    for k, jump in enumerate(jumps):
        some = step >> k & 1 == 1
        node[some] = jump[node[some]]
    turn = (node - np.repeat(starts, steps)) // states
    edits = [(best[v][0], best[v][1], None if best[v][0] == INSERT else int(t)) for v, t in zip(node.tolist(), turn.tolist())]
    ends = np.cumsum(steps)
    return costs, [edits[e - n:e] for e, n in zip(ends.tolist(), steps.tolist())]


def _edits(codes: pa.Array) -> pa.Array:
    costs, edits = least_edits(codes.to_pylist())
    return pa.array([{"cost": c, "edits": [dict(zip(("edit", "role", "turn"), e)) for e in own]} for c, own in zip(costs, edits)],
                    pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("turn", pa.int32())])))]))


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``, with its faults, edits and repaired turns.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired)``. ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other, ``audit`` the
    edits' initials, ``repaired`` an array of ``role, text``. A conversation
    without turns has zeros and empty results.
    """
    or_space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), or_space("role").alias("role"), or_space("text").alias("text"))
    # Both the windows and the groups below find a conversation's rows together.
    rows = rows.repartition("conv_id")
    end = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "copy", F.coalesce("fault", F.lit("")).alias("fault"))
    whole = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    mark = lambda t: F.when(t["fault"].isin("blank", "duplicate"), "-").when(t["fault"] == "truncated", "~").otherwise("")
    codes = F.transform("turns", lambda t: F.concat(F.rpad(F.substring(t["role"], 1, 1), 1, " "), mark(t)))
    found = whole.withColumn("illegal", F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))).withColumn("found", F.arrow_udf(_edits, _EDITS)(codes))
    source = lambda e: F.get("turns", e["turn"])
    repaired = F.transform(F.filter("found.edits", lambda e: e["edit"] != DELETE), lambda e: F.struct(
        F.coalesce(e["role"], source(e)["role"]).alias("role"), F.coalesce(source(e)["text"], F.lit("")).alias("text")))
    found = found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.cost",
                         F.array_join(F.transform("found.edits", lambda e: e["edit"]), "").alias("audit"), repaired.alias("repaired"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.select("conv_id").distinct().join(found, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired", F.array().cast("array<struct<role:string,text:string>>")).alias("repaired")))

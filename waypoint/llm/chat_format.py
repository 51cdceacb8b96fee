"""Chat transcripts repaired to legal role order and rendered as training text.

A legal conversation may open with a system turn and then alternates between
user and assistant, the user first. For any other sequence of roles, dynamic
programming finds the cheapest repair: joining a turn to the one before,
giving it another role, or inserting an empty turn before it. A long
conversation is held in parts: what each part costs from every role before it
to every role at its end is enough to find the cheapest repair of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The roles that may follow each role; "" is the start.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
# Other names that chat exports use for the roles.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "developer": "system"}
# Costs: joining turns of one role loses nothing; a new role changes who speaks;
# an empty turn makes up a speaker; joining turns of different roles does both.
MERGE, RELABEL, INSERT, MERGE_OTHER = 1, 2, 3, 4
# Turn numbers repaired at a time.
PART_TURNS = 1024
# Longer sequences of roles are rare and each takes much memory, so their repairs are not kept.
KEPT_TURNS = 32
# Opens a part whose first turn goes on with the last one of the part before.
MORE = "<|im_more|>"


def _reached(roles: tuple[str, ...], start: str) -> tuple[dict[str, int], list[dict[str, tuple[str, str]]]]:
    """Least cost of each role at the end of ``roles`` when they follow ``start``, and the steps that lead there."""
    best: dict[str, int] = {start: 0}
    steps: list[dict[str, tuple[str, str]]] = []
    for role in roles:
        reached: dict[str, int] = {}
        step: dict[str, tuple[str, str]] = {}

        def offer(state: str, cost: int, action: str, before: str) -> None:
            if cost < reached.get(state, cost + 1):
                reached[state], step[state] = cost, (action, before)

        for before, cost in best.items():
            if role in NEXT[before]:
                offer(role, cost, "keep", before)
            if before:
                offer(before, cost + (MERGE if role == before else MERGE_OTHER), "merge", before)
            for other in NEXT[before]:
                if other != role:
                    offer(other, cost + RELABEL, "relabel", before)
                if role in NEXT[other]:
                    offer(role, cost + INSERT, "insert", before)
        best = reached
        steps.append(step)
    return best, steps


def _short_kept(find):
    """Keeps the results for sequences of up to ``KEPT_TURNS`` roles: some 3 KB each, 60 MB in all."""
    kept = lru_cache(maxsize=20_000)(find)
    return wraps(find)(lambda roles, *rest: (kept if len(roles) <= KEPT_TURNS else find)(roles, *rest))


@_short_kept
def repair(roles: tuple[str, ...], start: str = "", end: str | None = None) -> tuple[int, tuple[tuple[str, str], ...]]:
    """Cheapest repair of a sequence of roles: ``(cost, ((action, role), ...))``, one action per turn.

    Actions are ``keep``, ``merge``, ``relabel`` and ``insert``; the last puts
    an empty turn before a kept one. Of equally cheap repairs, the one first in
    this order of trying wins, so the choice is always the same. The roles
    follow a turn of the role ``start`` and, if ``end`` is given, end with it.
    """
    best, steps = _reached(roles, start)
    state = end or min(best, key=best.__getitem__)
    cost, actions = best[state], []
    for step in reversed(steps):
        action, before = step[state]
        actions.append((action, state))
        state = before
    return cost, tuple(reversed(actions))


@_short_kept
def crossing(roles: tuple[str, ...]) -> tuple[float, ...]:
    """Cost of the cheapest repair from each key of ``NEXT`` before ``roles`` to each at their end, row by row."""
    return tuple(float(best.get(end, np.inf)) for best in (_reached(roles, start)[0] for start in NEXT) for end in NEXT)


def join_parts(crossings: list[list[float]]) -> list[tuple[str, str]]:
    """The roles before and at the end of each part in the cheapest repair of all parts in order."""
    names = list(NEXT)
    cost = np.array([np.inf if name else 0.0 for name in names])
    origins = []
    for costs in crossings:
        total = cost[:, None] + np.reshape(costs, (len(names), -1))
        origins.append(total.argmin(0))
        cost = total.min(0)
    at, out = int(cost.argmin()), []
    for origin in reversed(origins):
        out.append((names[origin[at]], names[at]))
        at = int(origin[at])
    return out[::-1]


COUNTED = ("merge", "relabel", "insert")
CHAT = "conv_id long, part long, n_turns int, merged int, relabelled int, inserted int, cost int, text string"


def _escaped(text: str) -> str:
    """Keeps a turn's text from forging turn marks."""
    return text.replace("<|im_", "<| im_")


def render(roles: list[str], texts: list[str], start: str = "", end: str | None = None, alone: bool = True) -> tuple[str, list[str], int]:
    """The repaired conversation as text, the action for each turn, and the repair's cost.

    ``start`` and ``end`` are those of ``repair``. A first turn that is joined
    to the one before has its role marked again if the text is to stand
    ``alone``; else the text opens with ``MORE``.
    """
    cost, steps = repair(tuple(roles), start, end)
    turns: list[tuple[str, list[str]]] = [] if alone or not steps or steps[0][0] != "merge" else [(MORE, [""])]
    at = start
    for (action, role), text in zip(steps, texts, strict=True):
        if action == "merge" and turns:
            turns[-1][1].append(text)
            continue
        if action == "insert":
            turns.append((next(x for x in NEXT[at] if role in NEXT[x]), []))
        turns.append((role, [text]))
        at = role
    out = "".join(f"{role if role == MORE else f'<|im_start|>{role}\n'}{_escaped('\n\n'.join(parts))}<|im_end|>\n" for role, parts in turns)
    return out, [a for a, _ in steps], cost


def _rendered(alone: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts, starts, ends = (batch.column(name).to_pylist() for name in ("roles", "texts", "start", "end"))
            done = [render(r, t, start or "", end, alone) for r, t, start, end in zip(roles, texts, starts, ends, strict=True)]
            counts = [[len(d[1]) for d in done], *([d[1].count(action) for d in done] for action in COUNTED), [d[2] for d in done]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("part"), *(pa.array(c, pa.int32()) for c in counts), pa.array([d[0] for d in done], pa.string())],
                ["conv_id", "part", "n_turns", "merged", "relabelled", "inserted", "cost", "text"])

    return run


def _crossed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [crossing(tuple(roles)) for roles in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.float64()))], ["conv_id", "part", "costs"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            start, end = zip(*join_parts([p["costs"] for p in parts]), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv] * len(parts), pa.int64()), pa.array([p["part"] for p in parts], pa.int64()), pa.array(start), pa.array(end)],
                ["conv_id", "part", "start", "end"])


def format_chats(turns: DataFrame, split: bool = False) -> DataFrame:
    """One training text for each conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, part, n_turns, merged, relabelled, inserted, cost,
    text``. Rows equal in all four columns are copies and count once; turns go
    by number, those without one last, and ties by role and text. Roles are
    read without regard to case and white space; an unknown or null one always
    has to be changed or joined. A null text is empty.

    The repair is the cheapest of the whole conversation, worked out in parts
    of ``PART_TURNS`` turn numbers. With ``split``, each ``part`` keeps a text of
    its own, for conversations whose text does not fit one value of 2 GB;
    otherwise ``part`` is 0.
    """
    role = F.lower(F.trim(F.coalesce(F.col("role").cast("string"), F.lit(""))))
    names = F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair])
    turn = F.col("turn").cast("long")
    # The id is in a struct because a null key would find no partner in a join.
    listed = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conv"), F.floor(turn / PART_TURNS).cast("long").alias("part"),
        F.struct(turn.isNull().alias("last"), turn.alias("turn"), F.coalesce(F.try_element_at(names, role), role, F.lit("")).alias("role"),
                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("t"))
    numbered = listed.where(~F.col("t.last"))
    final = numbered.groupBy("conv").agg(F.max("part").alias("final"))
    unnumbered = listed.where("t.last").join(final, "conv", "left").select("conv", F.coalesce("final", F.lit(0)).alias("part"), "t")
    whole = numbered.union(unnumbered).groupBy("conv", "part").agg(F.array_sort(F.collect_set("t")).alias("t")).select(
        "conv", "part", F.col("t.role").alias("roles"), F.col("t.text").alias("texts"))
    costs = whole.select("conv.conv_id", "part", "roles").mapInArrow(_crossed, "conv_id long, part long, costs array<double>")
    long = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("parts")).where(F.size("parts") > 1)
    ends = long.mapInArrow(_joined, "conv_id long, part long, start string, end string").select(
        F.struct("conv_id").alias("conv"), "part", "start", "end")
    # Hashing the few ends spares sorting the texts.
    found = whole.join(ends.hint("shuffle_hash"), ["conv", "part"], "left").select("conv.conv_id", "part", "roles", "texts", "start", "end")
    if split:
        return found.mapInArrow(_rendered(True), CHAT)
    # Only conversations of several parts have ends; their texts are put together again.
    parts = found.where("start IS NOT NULL").mapInArrow(_rendered(False), CHAT).groupBy("conv_id").agg(
        *[F.sum(c).cast("int").alias(c) for c in ("n_turns", "merged", "relabelled", "inserted", "cost")],
        F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
    text = F.replace(F.array_join("parts.text", ""), F.lit(f"<|im_end|>\n{MORE}"), F.lit(""))
    short = found.where("start IS NULL").mapInArrow(_rendered(True), CHAT).withColumn("part", F.lit(0).cast("long"))
    return short.unionByName(parts.select(
        "conv_id", F.lit(0).cast("long").alias("part"), "n_turns", "merged", "relabelled", "inserted", "cost", text.alias("text")))

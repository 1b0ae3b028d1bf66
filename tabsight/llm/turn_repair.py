"""Repair logged conversations whose turns are damaged or out of order.

A conversation that can be trained on is empty, or an optional system turn followed by pairs of
a user turn and an answer.  Logs break this rule: turns get lost, arrive twice or end early.
``repaired_parts`` finds the cheapest edits that restore it.

The parser is a generalised LR parser with errors.  Keeping, deleting, re-labelling and inserting
a turn each push a stack on in their own way, so many stacks grow side by side.  Once a pair is
complete it is reduced, and the top of a stack alone decides what may follow.  Stacks with equal
tops therefore merge, and the smallest (cost, audit) stays.

A conversation is parsed in parts of ``PART_TURNS`` turn numbers.  Each part is parsed from every
top that it could start with, which leaves a few numbers; a short fold over the parts of a
conversation then picks the path.  So one very long conversation is spread over many tasks.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.common import WHITE_SPACE, materialise

PART_TURNS = 1024
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1     # costs; keeping a turn is free

# Top of a stack ("": nothing kept yet, "a": complete pairs) -> what may follow it.
FOLLOW = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
COMPLETE = ("", "a")

_PATHS = "array<struct<entry:string,top:string,cost:bigint,audit:string,roles:string>>"
_CHOICE = "struct<cost:bigint,parts:array<struct<part:bigint,audit:string,roles:string>>>"


def _merge(stacks: dict, top: str, path: tuple[int, str, str]) -> None:
    if top not in stacks or path < stacks[top]:
        stacks[top] = path


def _with_insertions(stacks: dict) -> dict:
    """Also reach tops by made-up turns.  Two are enough: a third one repeats a top."""
    stacks = dict(stacks)
    for _ in range(2):
        for top, (cost, audit, roles) in list(stacks.items()):
            role = FOLLOW[top][-1]
            _merge(stacks, role, (cost + INSERT, audit + "I", roles + role))
    return stacks


def advance(stacks: dict, symbols: str) -> dict:
    """Push all ``stacks`` over a run of turns, one symbol for each turn.

    ``d``: has to go.  Else the role's initial, ``x`` for an unknown role, and a capital letter if
    the text is truncated.  A stack is (cost, audit, roles): one letter of each for every edit.
    """
    for symbol in symbols:
        grown: dict = {}
        for top, (cost, audit, roles) in _with_insertions(stacks).items():
            _merge(grown, top, (cost + DELETE, audit + "D", roles + "-"))
            if symbol != "d":
                loss, own = cost + TRUNCATED * symbol.isupper(), symbol.lower()
                role = FOLLOW[top][-1]
                _merge(grown, role, (loss + REROLE, audit + "R", roles + role))
                if own in FOLLOW[top]:
                    _merge(grown, own, (loss, audit + "K", roles + own))
        stacks = grown
    return stacks


@lru_cache(maxsize=20_000)
def part_paths(symbols: str) -> list[tuple[str, str, int, str, str]]:
    """The best path through one part from each top to each top."""
    return [(entry, top, *path) for entry in FOLLOW
            for top, path in advance({entry: (0, "", "")}, symbols).items()]


def choose_paths(parts: list) -> tuple[int, list[tuple[int, str, str]]]:
    """The cheapest way through all parts of a conversation, in order, to a complete one."""
    stacks: dict = {"": (0, "", "")}
    for part in parts:
        grown: dict = {}
        for entry, top, cost, audit, roles in part["paths"]:
            if entry in stacks:
                before = stacks[entry]
                _merge(grown, top, (before[0] + cost, before[1] + audit, before[2] + roles))
        stacks = grown
    stacks = _with_insertions(stacks)
    cost, audit, roles = min(stacks[top] for top in COMPLETE if top in stacks)
    cut, at = [], 0
    for part in parts:                      # give every part the edits of its own turns
        end, turns = at, part["turns"]
        while turns:
            turns -= audit[end] != "I"
            end += 1
        cut.append([part["part"], audit[at:end], roles[at:end]])
        at = end
    cut[-1][1] += audit[at:]
    cut[-1][2] += roles[at:]
    return cost, [tuple(c) for c in cut]


def _fault(text: Column, seen_before: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated or none."""
    end = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(end == "", "blank").when(seen_before, "duplicate") \
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("none")


def repaired_parts(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of every conversation, one row for each of its parts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A role is told by its first letter:
    s(ystem), u(ser) or a(ssistant).  Turns that are blank or repeat an earlier role and text are
    always deleted; a text without a final ``.``, ``!`` or ``?`` is truncated and costs 1 if kept.

    Returns ``conv_id``, ``part``, ``cost`` (of the whole conversation), ``audit`` (the edits:
    K keep, D delete, R rerole, I insert), ``turns`` (what came in: ``turn``, ``role``, ``text``,
    ``fault``, in order) and ``repaired`` (``role``, ``text``).  Of equally cheap repairs the one with
    the smallest audit counts.

    Turns are ordered by number, those without one first, then by role and text.  Missing text is
    blank; a missing role is an unknown one, which can't be kept; rows without ``conv_id`` form one
    conversation.  Texts of any length are taken whole.  An empty table gives an empty result.
    Further columns are ignored.  Turns that share one number stay in one part.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1 << 62))
    rows = turns.select("conv_id", part.alias("part"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Copies are folded within a part first; only one row for each part then looks for earlier ones.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("part")
    rows = rows.groupBy("conv_id", "part", "role", "text") \
        .agg(F.array_sort(F.collect_list(F.struct("turn"))).alias("at")) \
        .withColumn("again", F.row_number().over(same) > 1) \
        .select("conv_id", "part", "role", "text", "again", F.posexplode("at").alias("copy", "at"))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turn = F.struct(F.col("at.turn").alias("turn"), "role", "text", "copy",
                    _fault(F.col("text"), F.col("again") | (F.col("copy") > 0)).alias("fault"), initial.alias("initial"))
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    symbols = F.transform("turns", lambda t: F.when(t.fault.isin("blank", "duplicate"), "d")
                          .when(t.fault == "truncated", F.upper(t.initial)).otherwise(t.initial))
    parts = materialise(parts.withColumn("symbols", F.array_join(symbols, "")), "turns")

    paths, choose = F.udf(part_paths, _PATHS, useArrow=True), F.udf(choose_paths, _CHOICE, useArrow=True)
    summary = F.struct("part", F.length("symbols").alias("turns"), paths("symbols").alias("paths"))
    chosen = parts.select("conv_id", summary.alias("summary")).groupBy("conv_id") \
        .agg(choose(F.array_sort(F.collect_list("summary"))).alias("c")) \
        .select(F.col("conv_id").alias("_id"), F.col("c.cost").alias("cost"), F.inline("c.parts").alias("_part", "audit", "roles"))
    return parts.join(chosen, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("part") == F.col("_part"))) \
        .select("conv_id", "part", "cost", "audit", "turns", _apply(F.col("turns"), F.col("audit"), F.col("roles")).alias("repaired"))


def _apply(turns: Column, audit: Column, roles: Column) -> Column:
    """The turns that remain after the edits; ``roles`` has the initial that each edit leaves."""
    def turn(role: Column, i: Column) -> Column:
        edit = F.substr(audit, i + 1, F.lit(1))
        used = F.length(F.regexp_replace(F.substr(audit, F.lit(1), i + 1), "I", ""))
        old = F.get(turns, used - 1)
        return F.struct(F.when(edit == "K", old.role).when(role == "u", "user").otherwise("assistant").alias("role"),
                        F.when(edit == "I", "").otherwise(old.text).alias("text"), role.alias("initial"))
    steps = F.transform(F.filter(F.split(roles, ""), lambda r: r != ""), turn)
    return F.filter(steps, lambda t: t.initial != "-")

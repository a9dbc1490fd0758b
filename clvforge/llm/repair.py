"""Repair of conversations whose turns are missing, repeated, blank or out of role.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant's.  The cheapest edits that get there are
found by a generalised LR parse of the roles: a stack can only end in four ways,
and all stacks that end alike are kept as one, under the cheapest edits that lead
to it.  So the graph of stacks has at most four tops, however many edits are open.

Turns are parsed in segments of stored, ordered rows.  Most conversations lie in
one.  Segments of a conversation that spans several are parsed from every top a
stack may have, side by side, and the tops between them are settled afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

ROLES = {"u": "user", "a": "assistant"}  # roles that edits may give

# What may follow a stack that ends in a system, user or assistant turn, or is empty.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# The turns that complete a stack.
ENDINGS = {"": "", "s": "IuIa", "u": "Ia", "a": ""}

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1  # costs; the last is that of a truncated turn left in

MOVES = "array<struct<start:string,end:string,cost:long,rank:int>>"

SPACE = r"[\x20\x09-\x0D]"
EDIT = "[KDRI][ua]?"  # one edit, with the role that it gives

# Ordered from the least edits, as text, to the greatest: (cost above the cheapest, end of the stack).
Tops = tuple[tuple[int, str], ...]


@cache
def _edits(end: str, turn: str) -> list[tuple[int, str, str]]:
    """What may be done about a turn: (cost, edits, new end of the stack).

    ``turn`` is the initial of its role, in upper case if it is truncated, or
    ``-`` if it has to go.
    """
    found = [(DELETE, "D", end)]
    if turn != "-":
        role, cost = turn.lower(), TRUNCATED * turn.isupper()
        # a second turn inserted here would only lead back to where one began
        for before, price, at in [("", 0, end)] + [("I" + r, INSERT, r) for r in FOLLOWS[end] if r in ROLES]:
            for r in FOLLOWS[at]:
                if r == role and (r in ROLES or not before):
                    found.append((cost + price, before + "K", r))
                if r in ROLES:
                    found.append((cost + price + REROLE, before + "R" + r, r))
    return found


@cache
def _step(tops: Tops, turn: str) -> tuple[int, Tops, dict[str, tuple[str, str]]]:
    """Parse one turn: the rise of the least cost, the new tops, and how each came about (old end, edits).

    Stacks with the same end merge.  Equal costs are settled by the text of all
    edits so far, for which the order of the old tops stands: no edits so far
    can begin with others in full, as all end with what was done about the same turn.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for rank, (cost, end) in enumerate(tops):
        for more, edits, new in _edits(end, turn):
            best[new] = min(best.get(new, (1 << 30, 0, "")), (cost + more, rank, edits))
    least = min(cost for cost, _, _ in best.values())
    ordered = sorted(best, key=lambda end: best[end][1:])
    return least, tuple((best[end][0] - least, end) for end in ordered), {end: (tops[best[end][1]][1], best[end][2]) for end in best}


def parse(turns: str, end: str = "") -> tuple[list[tuple[int, str]], list[dict[str, tuple[str, str]]]]:
    """The tops after all ``turns``, with full costs, from a stack with this end; and the links back."""
    tops, total, links = ((0, end),), 0, []
    for turn in turns:
        more, tops, link = _step(tops, turn)
        total += more
        links.append(link)
    return [(total + cost, end) for cost, end in tops], links


def edits(turns: str, start: str = "", end: str | None = None) -> list[str]:
    """The edits of each turn that lead from one end of the stack to another, or to a sound conversation."""
    tops, links = parse(turns, start)
    last = ""
    if end is None:
        _, _, end = min((cost + INSERT * ENDINGS[end].count("I"), rank, end) for rank, (cost, end) in enumerate(tops))
        last = ENDINGS[end]
    done = []
    for link in reversed(links):
        end, edit = link[end]
        done.append(edit)
    done.reverse()
    if done:
        done[-1] += last
    return done


def _settle(segments: pd.DataFrame) -> pd.DataFrame:
    """Choose the ends of the stack between the segments of one conversation."""
    segments = segments.sort_values("part")
    after = {end: INSERT * ending.count("I") for end, ending in ENDINGS.items()}
    choices = []
    for moves in reversed(segments["moves"].tolist()):
        least: dict[str, tuple[int, int, str]] = {}
        for m in moves:
            least[m["start"]] = min(least.get(m["start"], (1 << 62, 0, "")), (m["cost"] + after[m["end"]], m["rank"], m["end"]))
        after = {start: cost for start, (cost, _, _) in least.items()}
        choices.append({start: end for start, (_, _, end) in least.items()})
    starts, ends = [""], []
    for choice in reversed(choices):
        ends.append(choice[starts[-1]])
        starts.append(ends[-1])
    return pd.DataFrame({"conv_id": segments["conv_id"], "part": segments["part"], "start": starts[:-1], "end": [*ends[:-1], None]})


def _moves(turns: pd.Series) -> pd.Series:
    """All ways through a segment."""
    return turns.map(lambda t: [{"start": s, "end": end, "cost": cost, "rank": rank} for s in FOLLOWS for rank, (cost, end) in enumerate(parse(t, s)[0])])


def _chosen(turns: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([edits(t, s or "", None if pd.isna(e) else e) for t, s, e in zip(turns, start.fillna(""), end)])


def _fault(text: Column, repeated: Column) -> Column:
    blank = ~text.rlike(SPACE.replace("[", "[^", 1))
    return F.when(blank, "blank").when(repeated, "duplicate").when(~text.rlike(rf"[.!?]{SPACE}*\z"), "truncated")


def repair(turns: DataFrame) -> DataFrame:
    """Every turn (conv_id, turn, role, text) with its edit, and the turns that were put in.

    Returns conv_id, place and step (their order), edit (K keep, D delete, R
    rerole, I insert), new_role (what the turn's role is now; null if deleted),
    turn, role, text and fault: ``blank``, ``duplicate`` of an earlier turn in
    role and text, or ``truncated``, without an end of sentence.  Blank turns and
    duplicates are always deleted.  The repaired conversation is what has a
    ``new_role``.  Of equally cheap edits, the least as text are chosen.

    Turns are taken by ``turn``, nulls first, then by role and text.  Null roles
    and texts count as empty; a null conv_id is a conversation like others.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "repair")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    # the row comes last in the order, so that even very many equal rows are split
    order = ["conv_id", "turn", "role", "text", "row"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    placed.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{path}/turns")
    stored = spark.read.parquet(f"{path}/turns")

    same = [F.col("conv_id").eqNullSafe(F.col("c")), F.col("role") == F.col("r"), F.col("print") == F.col("p")]
    prints = stored.select("conv_id", "place", "role", F.md5("text").alias("print"), _fault(F.col("text"), F.lit(False)).alias("own"))
    first = prints.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("print").alias("p"))
    first = first.agg(F.min("place").alias("first"), F.count("*").alias("uses")).filter("uses > 1").drop("uses")
    fault = F.when((F.col("place") > F.col("first")) & ~F.col("own").eqNullSafe("blank"), "duplicate").otherwise(F.col("own"))
    judged = prints.join(first, same, "left").select("conv_id", "place", "role", fault.alias("fault"))

    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    listed = F.sort_array(F.collect_list(F.struct("place", sign.alias("sign"), "fault")))
    # the upper bits of a place number the stored partition
    segments = judged.groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(listed.alias("rows"))
    segments.withColumn("signs", F.array_join("rows.sign", "")).write.parquet(f"{path}/segments")
    segments = spark.read.parquet(f"{path}/segments")

    # a stored partition shares at most its first and its last conversation with others
    split = F.broadcast(segments.groupBy("conv_id").count().filter("count > 1").select(F.col("conv_id").alias("c")))
    spanning = segments.join(split, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi").select("conv_id", "part", F.pandas_udf(_moves, MOVES)("signs").alias("moves"))
    conv = turns.schema["conv_id"].dataType.simpleString()
    ends = spanning.groupBy("conv_id").applyInPandas(_settle, f"conv_id {conv}, part long, start string, end string")
    ends = F.broadcast(ends.select(F.col("conv_id").alias("c"), F.col("part").alias("p"), "start", "end"))
    known = segments.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")), "left")
    edited = known.select(F.explode(F.arrays_zip("rows", F.pandas_udf(_chosen, "array<string>")("signs", "start", "end").alias("edits"))).alias("e"))
    edited = edited.select("e.rows.place", "e.rows.fault", F.posexplode(F.regexp_extract_all("e.edits", F.lit(EDIT), F.lit(0))).alias("step", "done"))

    edit, given, put_in = F.substring("done", 1, 1), F.substring("done", 2, 1), F.col("done").startswith("I")
    new_role = F.when(given == "u", ROLES["u"]).when(given == "a", ROLES["a"]).when(edit == "K", F.col("role"))
    own = lambda c: F.when(~put_in, F.col(c)).alias(c)
    return stored.join(edited, "place").select(
        "conv_id", "place", "step", edit.alias("edit"), new_role.alias("new_role"), own("turn"), own("role"), F.when(put_in, "").otherwise(F.col("text")).alias("text"), own("fault"),
    )

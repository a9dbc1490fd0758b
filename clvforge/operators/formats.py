r"""Learn in which formats the values of text columns are written.

A value's shape is its text with every run of digits or letters replaced by one
sign, beside the lengths of these runs.  Shapes that differ only in the length of
one run of digits belong to one format, so ``1200.50`` and ``99.5`` do, while
``2024-02-30`` and ``30-02-2024`` do not.

A placeholder such as ``n/a`` or ``#REF!`` has a shape as well.  It gives itself
away by repeating one value: a shape is a format if no value makes up more than
``MOST_FOR_ONE`` of it, or if it holds ``LEAST_SHARE`` of the whole column.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_FOR_ONE = 0.2
LEAST_SHARE = 0.01
MOST_FORMATS = 12  # listed per column

# The sign for a run in a shape and the class of its characters.
RUNS = {"9": "[0-9]", "a": "[A-Za-z]", "é": r"[^\x00-\x7F]"}
SPECIAL = re.compile(r"[\\.\[\]{}()*+?^$|]")


def trimmed(value: Column) -> Column:
    """The value without white space around it; null if nothing is left."""
    return F.nullif(F.regexp_replace(value, r"^\s+|\s+$", ""), F.lit(""))


def _shape(value: Column) -> Column:
    # non-ASCII characters first, as their sign is one itself
    for sign, kind in reversed(RUNS.items()):
        value = F.regexp_replace(value, f"{kind}+", sign)
    return value


def _run_lengths(value: Column) -> Column:
    runs = F.regexp_extract_all(value, F.lit("|".join(f"{kind}+" for kind in RUNS.values())), F.lit(0))
    return F.transform(runs, F.length)


def expression(shape: str, least: list[int], most: list[int]) -> str:
    """The regular expression for a shape whose runs have these lengths."""
    parts, run = [], 0
    for sign in shape:
        if sign in RUNS:
            low, high = least[run], most[run]
            parts.append(RUNS[sign] + (f"{{{low}}}" if low == high else f"{{{low},{high}}}"))
            run += 1
        else:
            parts.append(SPECIAL.sub(r"\\\g<0>", sign))
    return "".join(parts)


def merge_shapes(rows: pd.DataFrame) -> pd.DataFrame:
    """The formats of one shape, from its run lengths with their number of lines and that of the commonest value."""
    column, shape = rows["column_name"].iloc[0], rows["shape"].iloc[0]
    digits = [k for k, sign in enumerate(s for s in shape if s in RUNS) if sign == "9"]
    vectors = [tuple(lengths[k] for k in digits) for lengths in rows["lengths"]]
    group = {v: v for v in vectors}

    def root(v: tuple) -> tuple:
        while group[v] != v:
            v = group[v]
        return v

    seen: dict[tuple, tuple] = {}
    for v in sorted(group):
        for k in range(len(v)):
            other = seen.setdefault((k, v[:k] + v[k + 1 :]), v)
            group[root(v)] = root(other)
    found = []
    for _, own in rows.groupby([str(root(v)) for v in vectors]):
        runs = list(zip(*own["lengths"])) or []
        found.append((column, expression(shape, [min(r) for r in runs], [max(r) for r in runs]), own["lines"].sum(), own["commonest"].max()))
    return pd.DataFrame(found, columns=["column_name", "format", "lines", "commonest"])


def learn_formats(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The formats found in each column, at most ``MOST_FORMATS``: column_name, format.

    Formats are regular expressions for the whole trimmed value.  Null and blank
    values are left out.
    """
    values = lines.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), trimmed(F.col(c)).alias("value")) for c in columns])).alias("v"))
    counts = values.filter("v.value IS NOT NULL").groupBy("v.column_name", "v.value").agg(F.count("*").alias("n"))
    shapes = counts.groupBy("column_name", _shape(F.col("value")).alias("shape"), _run_lengths(F.col("value")).alias("lengths"))
    shapes = shapes.agg(F.sum("n").alias("lines"), F.max("n").alias("commonest"))
    merged = shapes.groupBy("column_name", "shape").applyInPandas(merge_shapes, "column_name string, format string, lines long, commonest long")
    whole = F.broadcast(counts.groupBy("column_name").agg(F.sum("n").alias("all_lines")))
    varied, frequent = F.col("commonest") <= MOST_FOR_ONE * F.col("lines"), F.col("lines") >= LEAST_SHARE * F.col("all_lines")
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("lines"), "format"))
    return merged.join(whole, "column_name").filter(varied | frequent).withColumn("rank", rank).filter(F.col("rank") <= MOST_FORMATS).select("column_name", "format")


def compare_with_formats(lines: DataFrame, keys: list[str], formats: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """How many lines match each format, and all values that match none of their column's.

    Returns (column_name, format, lines) and (``keys``, column_name, value).
    """
    matches = lambda c, f: F.coalesce(trimmed(F.col(c)).rlike(rf"\A(?:{f})\z"), F.lit(False))
    pairs = [(c, f) for c, own in formats.items() for f in own]
    counted = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(f).alias("format"), F.count_if(matches(c, f)).alias("lines")) for c, f in pairs])
    empty = lines.sparkSession.createDataFrame([], "column_name string, format string, lines long")
    found = lines.agg(counted.alias("f")).select(F.inline("f")) if pairs else empty

    def broken(c: str) -> Column:
        known = F.lit(False)
        for f in formats[c]:
            known = known | matches(c, f)
        return F.struct(F.lit(c).alias("column_name"), F.when(~known, F.col(c)).alias("value"), trimmed(F.col(c)).alias("written"))

    every = lines.select(*keys, F.inline(F.array(*[broken(c) for c in formats])))
    return found, every.filter("value IS NOT NULL AND written IS NOT NULL").drop("written")

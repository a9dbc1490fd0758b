"""Exact global rankings without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Over all customers that task would hold the whole customer base, so global
positions are computed in three distributed steps instead:

1. A bounded sample of sort keys gives cut points, which split the rows into
   ordered buckets.  The key ends in a tie-breaking column, so a value shared by
   many rows still spreads over buckets.  Cut points only affect balance; the
   result is the same for any cut points.
2. Rows are counted per bucket.  The count table has at most one row per bucket,
   a bound fixed before the job runs, so it is broadcast.  A prefix sum over it
   gives each bucket's offset.
3. Within each bucket a window sorted on the key numbers the rows; the offset
   makes the number global.

Tiles need no position per row: only the keys at which tiles end are looked up,
in the buckets that hold them, and every row is compared with these.

The same idea gives running totals over a descending order with ties included
(a ``RANGE`` frame): aggregate per distinct value first, so ties become one row,
then run the prefix over distinct values.

The input is read three times (row count, sample, final plan).  It is usually
an aggregate over all purchases, so it is written once to the session's
checkpoint folder and every read starts from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

# Target rows per bucket; one task sorts a bucket, or several if there are few tasks, so it must take a small part of a task's memory.
ROWS_PER_BUCKET = 500_000
# Upper bound on buckets (and on the broadcast count table).
MAX_BUCKETS = 2048
# Sampled keys per bucket when choosing cut points.
SAMPLE_PER_BUCKET = 20


@dataclass(frozen=True)
class SortKey:
    """One component of a sort order."""

    column: str
    descending: bool = False
    nulls_last: bool = False


def _zero(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def key_columns(df: DataFrame, keys: list[SortKey], prefix: str = "_k") -> list[tuple[str, Column]]:
    """Null-free columns whose ascending lexicographic order equals the requested order.

    Each key becomes a null flag and a value: the flag sorts NULLs first or
    last, and a descending numeric value is negated.
    """
    out = []
    for i, k in enumerate(keys):
        c = F.col(k.column)
        flag = c.isNull() if k.nulls_last else c.isNotNull()
        out.append((f"{prefix}{i}n", flag))
        dtype = df.schema[k.column].dataType
        if k.descending and not isinstance(dtype, T.NumericType):
            raise TypeError(f"descending order needs a numeric column, got {k.column}: {dtype}")
        value = F.coalesce(-c if k.descending else c, _zero(dtype))
        out.append((f"{prefix}{i}v", value))
    return out


def _lex_le(cols: list[str], cut: tuple) -> Column:
    """Lexicographic ``(cols) <= cut`` over null-free columns."""
    expr = F.col(cols[-1]) <= F.lit(cut[-1])
    for name, value in zip(reversed(cols[:-1]), reversed(cut[:-1])):
        expr = (F.col(name) < F.lit(value)) | ((F.col(name) == F.lit(value)) & expr)
    return expr


def _bucket_expr(cols: list[str], cuts: list[tuple]) -> Column:
    """Index of the first cut point >= key (len(cuts) when none), by binary search."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_lex_le(cols, cuts[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(cuts))


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder and read back.

    A reliable checkpoint, so the rows survive the loss of the executors that
    computed them and later reads do not re-run the upstream aggregates.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def choose_buckets(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return int(max(1, min(MAX_BUCKETS, -(-n_rows // max(1, rows_per_bucket)))))


def _cut_points(df: DataFrame, cols: list[str], n_rows: int, n_buckets: int, seed: int) -> list[tuple]:
    if n_buckets <= 1 or n_rows == 0:
        return []
    want = n_buckets * SAMPLE_PER_BUCKET
    fraction = min(1.0, 2.0 * want / n_rows)
    # A bounded sample: about ``want`` keys, never the table.
    sample = df.select(*cols).sample(False, fraction, seed).limit(4 * want).collect()
    keys = sorted(tuple(r) for r in sample)
    if not keys:
        return []
    step = len(keys) / n_buckets
    cuts = sorted({keys[min(len(keys) - 1, int(step * (i + 1)))] for i in range(n_buckets - 1)})
    return cuts


def with_global_position(
    df: DataFrame,
    keys: list[SortKey],
    out: str = "position",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    n_rows: int | None = None,
    seed: int = 17,
) -> tuple[DataFrame, int]:
    """Add ``out``: the 1-based position of each row in the order ``keys``.

    The order must be total (end ``keys`` with a unique column) for positions
    to be deterministic.  Returns the frame and the row count N.  Runs one
    count (unless ``n_rows`` is given) and one bounded sample on the driver.
    """
    kc = key_columns(df, keys)
    names = [n for n, _ in kc]
    keyed = _materialized(df.select("*", *[c.alias(n) for n, c in kc]))
    if n_rows is None:
        n_rows = keyed.count()
    n_buckets = choose_buckets(n_rows, rows_per_bucket)
    cuts = _cut_points(keyed, names, n_rows, n_buckets, seed)
    bucketed = keyed.withColumn("_bucket", _bucket_expr(names, cuts) if cuts else F.lit(0))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The count table has at most len(cuts) + 1 <= MAX_BUCKETS rows.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    within = Window.partitionBy("_bucket").orderBy(*names)
    ranked = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        out, (F.col("_off") + F.row_number().over(within)).cast("bigint")
    )
    return ranked.drop("_bucket", "_off", *names), n_rows


def ntile_of_position(position, n_rows: int, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based position among ``n_rows`` rows, as
    ``NTILE``: the first ``n_rows mod tiles`` tiles hold one row more."""
    pos = F.col(position) if isinstance(position, str) else position
    q, e = divmod(n_rows, tiles)
    big = e * (q + 1)
    first = F.floor((pos - 1) / F.lit(q + 1)) + 1
    if q == 0:
        return first.cast("bigint")
    second = F.lit(e) + F.floor((pos - F.lit(big) - 1) / F.lit(q)) + 1
    return F.when(pos <= F.lit(big), first).otherwise(second).cast("bigint")


def with_ntile(
    df: DataFrame, keys: list[SortKey], tiles: int, out: str, rows_per_bucket: int = ROWS_PER_BUCKET, n_rows=None
) -> tuple[DataFrame, int]:
    """Add ``out``: ``NTILE(tiles)`` over the total order ``keys``, computed without one-task sorting."""
    ranked, n = with_global_position(df, keys, out="_pos", rows_per_bucket=rows_per_bucket, n_rows=n_rows)
    return ranked.withColumn(out, ntile_of_position("_pos", n, tiles)).drop("_pos"), n


def descending_running_total(
    values: DataFrame,
    value_col: str,
    weight_cols: list[str],
    group_cols: list[str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    seed: int = 23,
) -> DataFrame:
    """Running totals of ``weight_cols`` over ``value_col`` descending, ties included.

    ``values`` must hold one row per distinct (group, value), already
    aggregated, with NULL values excluded.  Adds ``cum_<w>`` for each weight:
    the total of that weight over rows of the same group whose value is at
    least this row's.  Buckets are cut over (group, value) so that neither a
    large group nor a long run of values lands in one task.
    """
    group_cols = list(group_cols or [])
    keys = [SortKey(g) for g in group_cols] + [SortKey(value_col, descending=True)]
    kc = key_columns(values, keys)
    names = [n for n, _ in kc]
    keyed = _materialized(values.select("*", *[c.alias(n) for n, c in kc]))
    n_rows = keyed.count()
    n_buckets = choose_buckets(n_rows, rows_per_bucket)
    cuts = _cut_points(keyed, names, n_rows, n_buckets, seed)
    bucketed = keyed.withColumn("_bucket", _bucket_expr(names, cuts) if cuts else F.lit(0))
    # Group columns may be NULL; partition and join on their null-free key columns.
    gkeys = names[: 2 * len(group_cols)]
    sums = bucketed.groupBy(*gkeys, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weight_cols])
    prior = Window.partitionBy(*gkeys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *gkeys, "_bucket", *[F.coalesce(F.sum(f"_b_{w}").over(prior), F.lit(0)).alias(f"_o_{w}") for w in weight_cols]
    )
    within = Window.partitionBy(*gkeys, "_bucket").orderBy(*names).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = bucketed.join(offsets, [*gkeys, "_bucket"], "inner")
    for w in weight_cols:
        joined = joined.withColumn(f"cum_{w}", F.col(f"_o_{w}") + F.sum(w).over(within))
    return joined.drop("_bucket", *names, *[f"_o_{w}" for w in weight_cols])


def with_ntiles(
    df: DataFrame,
    specs: list[tuple[list[SortKey], int, str]],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    n_rows: int | None = None,
    seed: int = 29,
) -> tuple[DataFrame, int]:
    """Add several ``NTILE`` columns at once; ``specs`` holds (keys, tiles, out).

    Each order must be total.  One count and one bounded sample serve every
    ranking.  Rows are counted per bucket, and the last key of each tile is
    found by sorting only the bucket it lies in; no ranking moves the whole table.
    """
    keyed = df
    per_spec = []
    for j, (keys, tiles, out) in enumerate(specs):
        kc = key_columns(df, keys, prefix=f"_k{j}_")
        keyed = keyed.select("*", *[c.alias(n) for n, c in kc])
        per_spec.append(([n for n, _ in kc], tiles, out))
    keyed = _materialized(keyed)
    if n_rows is None:
        n_rows = keyed.count()
    n_buckets = choose_buckets(n_rows, rows_per_bucket)
    all_names = [n for names, _, _ in per_spec for n in names]
    sample_rows = []
    if n_buckets > 1 and n_rows:
        want = n_buckets * SAMPLE_PER_BUCKET
        fraction = min(1.0, 2.0 * want / n_rows)
        sample_rows = keyed.select(*all_names).sample(False, fraction, seed).limit(4 * want).collect()
    buckets = []
    for names, _, _ in per_spec:
        idx = [all_names.index(n) for n in names]
        keys_sorted = sorted(tuple(r[i] for i in idx) for r in sample_rows)
        cuts = []
        if keys_sorted:
            step = len(keys_sorted) / n_buckets
            cuts = sorted({keys_sorted[min(len(keys_sorted) - 1, int(step * (i + 1)))] for i in range(n_buckets - 1)})
        buckets.append(_bucket_expr(names, cuts) if cuts else F.lit(0))
    # At most MAX_BUCKETS counts per ranking.
    pairs = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), b.alias("b")) for j, b in enumerate(buckets)])).alias("p")
    counts = {(r.j, r.b): r["count"] for r in keyed.select(pairs).groupBy("p.j", "p.b").count().collect()}
    result = keyed
    for j, (names, tiles, out) in enumerate(per_spec):
        ends = _last_keys(keyed.select(*names, buckets[j].alias("_b")), names, {b: n for (k, b), n in counts.items() if k == j}, tile_ends(n_rows, tiles))
        tile = F.lit(tiles)
        for t, end in reversed(list(enumerate(ends, 1))):
            tile = F.when(_lex_le(names, end), F.lit(t)).otherwise(tile)
        result = result.withColumn(out, tile.cast("bigint"))
    return result.drop(*all_names), n_rows


def tile_ends(n_rows: int, tiles: int) -> list[int]:
    """The last position of every tile but the last, as ``NTILE`` deals ``n_rows`` rows; empty tiles are left out."""
    q, e = divmod(n_rows, tiles)
    return [t * q + min(t, e) for t in range(1, min(tiles, n_rows + 1))]


def _last_keys(keyed: DataFrame, names: list[str], counts: dict[int, int], positions: list[int]) -> list[tuple]:
    """The keys at the given positions of the order ``names``; ``_b`` is the bucket of a row and ``counts`` their sizes."""
    wanted, before = {}, 0
    for bucket in sorted(counts):
        for p in positions:
            if before < p <= before + counts[bucket]:
                wanted[bucket, p - before] = p
        before += counts[bucket]
    if not wanted:
        return []
    place = F.row_number().over(Window.partitionBy("_b").orderBy(*names))
    found = keyed.filter(F.col("_b").isin(sorted({b for b, _ in wanted}))).withColumn("_place", place)
    hit = F.lit(False)
    for bucket, at in wanted:
        hit = hit | ((F.col("_b") == bucket) & (F.col("_place") == at))
    keys = {wanted[r["_b"], r["_place"]]: tuple(r[n] for n in names) for r in found.filter(hit).collect()}
    return [keys[p] for p in positions]

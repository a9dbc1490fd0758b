"""Groups of documents that share most of their five-word runs.

Two documents are linked when the Jaccard similarity of their sets of runs is
at least ``PERCENT`` percent.  The join is exact and never compares all pairs:

1. Equal sets count as one, under one of their documents.  Runs are put in one
   order for all documents, those that are common in the corpus last.  Two linked documents then share one of the first quarter of
   their runs, so only these are shuffled, and documents meeting at one are
   looked at together.
2. Each document has a hashed bitmap of its set.  Bits that one set has and the
   other lacks bound their overlap from above.  Documents that may reach the
   limit, given their sizes, are joined to a candidate group.
3. The sets of a candidate group come together in a tile.  There the bitmaps
   come first again and the sorted sets of the remaining pairs are intersected.

Many documents that meet at one run, and large candidate groups, are cut into
bands of similar size, and only bands whose sizes allow a link share a tile, so
no task holds a whole large group.  In steps 2 and 3 documents that are already
connected aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .components import connected_components
from .text import slices, text_blocks

RUN = 5  # words
PERCENT = 75
COUNTERS = 1 << 20  # shared counters of how common runs are
SEGMENT = 1 << 14  # counters in one row while they are summed
TILE_RUNS = 1 << 21  # runs in the sets of one tile
BROADCAST_ROWS = 1 << 20  # group members that may be broadcast (16 bytes each)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    base = np.uint64(0x100000001B3)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    ones = np.ones(n, np.uint64)
    rising, falling = ones * base, ones * inverse
    rising[:1] = falling[:1] = 1
    return np.multiply.accumulate(rising), np.multiply.accumulate(falling)


def run_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``RUN`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words, but not none, has one run.
    """
    sets: list[np.ndarray] = []
    with np.errstate(over="ignore"):
        for start, end in text_blocks(texts):
            coded = [t.encode("utf-8", "surrogatepass") for t in texts[start:end]]
            data = np.frombuffer(b"\n".join(coded).lower() + b"\n", np.uint8)
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            edge = np.diff(blank.astype(np.int8), prepend=1)
            first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
            rising, falling = _powers(len(data) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * rising[:-1], dtype=np.uint64)])
            words = _mix((sums[last] - sums[first]) * falling[first] + (last - first).astype(np.uint64) * _ODD)
            bounds = np.searchsorted(first, np.cumsum([0, *(len(c) + 1 for c in coded)]))
            runs = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
            for k in range(RUN):
                runs = _mix(runs * _ODD + words[k : k + len(runs)])
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a >= RUN:
                    sets.append(np.unique(runs[a : b - RUN + 1]))
                else:
                    short = np.zeros(min(1, b - a), np.uint64)
                    for k in range(a, b):
                        short = _mix(short * _ODD + words[k])
                    sets.append(short)
    return sets


def _commonness(docs: DataFrame) -> Broadcast:
    """How often runs fall on each of ``COUNTERS`` counters, as a power of two above the mean.

    The counters only set the order in which runs are looked at, so runs that
    share one cost time and never a link.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            for runs in run_sets(batch["text"].tolist()):
                np.add.at(total, (runs % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = total.reshape(-1, SEGMENT)
        yield pd.DataFrame({"segment": range(len(parts)), "counts": [p.astype("<i8").tobytes() for p in parts]})

    def add(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SEGMENT, np.int64)
        for batch in rows:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, "<i8")
        yield pd.DataFrame({"segment": [key[0]], "counts": [total.tobytes()]})

    schema = "segment int, counts binary"
    summed = docs.select("text").na.drop().mapInPandas(count, schema).groupBy("segment").applyInPandas(add, schema).toPandas()
    total = np.zeros((COUNTERS // SEGMENT, SEGMENT), np.int64)
    for segment, counts in zip(summed["segment"], summed["counts"]):
        total[segment] = np.frombuffer(counts, "<i8")
    level = np.log2(np.maximum(1, total.reshape(-1) / (2 * total.mean() + 16))).astype(np.uint8)
    return docs.sparkSession.sparkContext.broadcast(level)


def bitmap(runs: np.ndarray) -> np.ndarray:
    """A hashed bitmap of about a bit per run, of a power of two bits."""
    bits = np.zeros(64 << max(0, int(len(runs) - 1).bit_length() - 6), np.uint8)
    bits[(runs >> np.uint64(30)) & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _at_width(one: np.ndarray, width: int) -> np.ndarray:
    while len(one) > width:
        one = one[: len(one) // 2] | one[len(one) // 2 :]
    return one


def connect(sizes: np.ndarray, maps: list[np.ndarray], sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links of at least ``PERCENT`` percent would.

    ``sizes`` must rise.  Without the ``sets`` themselves, all pairs that the
    bitmaps allow count as links.
    """
    group, links = np.arange(len(sizes)), []
    for k in range(len(sizes)):
        others = np.arange(k + 1, np.searchsorted(sizes, 100 * sizes[k] // PERCENT, side="right"))
        others = others[group[others] != group[k]]
        for at in range(0, len(others), 4096):
            part = others[at : at + 4096]
            part = part[group[part] != group[k]]
            if not len(part):
                continue
            theirs = np.stack([_at_width(maps[o], len(maps[k])) for o in part])
            most = sizes[k] - np.bitwise_count(maps[k] & ~theirs).sum(axis=1, dtype=np.int64)
            for other in part[100 * most >= PERCENT * (sizes[k] + sizes[part] - most)]:
                if group[other] == group[k]:
                    continue
                if sets:
                    both = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                    if 100 * both < PERCENT * (sizes[k] + sizes[other] - both):
                        continue
                group[group == group[other]] = group[k]
                links.append((k, int(other)))
    return links


def _possible_links(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Edges (a, b) that join all documents whose sets may be linked, going by their bitmaps.

    ``docs`` has one document of each set.
    """
    shared = _commonness(docs)

    def first_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level = shared.value
        for some in slices(batches):
            firsts = []
            for runs in run_sets(some["text"].tolist()):
                # linked sets share at least ceil(0.75 n) runs, so the others and one more are enough
                n = len(runs) - -(-PERCENT * len(runs) // 100) + 1 if len(runs) else 0
                order = np.argsort(level[(runs % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                firsts.append(runs[order[:n]].view(np.int64))
            yield pd.DataFrame({"run": np.concatenate(firsts), "doc_id": np.repeat(some["doc_id"].to_numpy(np.int64), [len(f) for f in firsts])})

    def meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The documents of each run that several have; equal lists of documents have one ``meeting``."""

        def several(run: np.ndarray, doc_id: np.ndarray) -> pd.DataFrame:
            first = np.flatnonzero(np.diff(run, prepend=run[:1] - 1))
            n = np.diff(first, append=len(run))
            name = np.repeat(np.add.reduceat(_mix(doc_id.astype(np.uint64) + _ODD), first).view(np.int64), n)
            return pd.DataFrame({"meeting": name, "doc_id": doc_id})[np.repeat(n, n) > 1].drop_duplicates()

        run, doc_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in filter(len, batches):
            run, doc_id = np.concatenate([run, batch["run"]]), np.concatenate([doc_id, batch["doc_id"]])
            last = np.searchsorted(run, run[-1])  # the last run may go on in the next batch
            if last:
                yield several(run[:last], doc_id[:last])
            run, doc_id = run[last:], doc_id[last:]
        if len(run):
            yield several(run, doc_id)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in filter(len, batches):
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["meeting"].searchsorted(rows["meeting"].iloc[-1])
            rest = rows.iloc[last:]
            yield joined(rows.iloc[:last])
        if rest is not None:
            yield joined(rest)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        ids, n, maps = rows["doc_id"].to_numpy(), rows["n_runs"].to_numpy(), [np.frombuffer(m, np.uint64) for m in rows["bitmap"]]
        first = np.flatnonzero(np.diff(rows["meeting"], prepend=rows["meeting"].iloc[:1] - 1)) if len(rows) else []
        pairs = [(ids[a + x], ids[a + y]) for a, b in zip(first, [*first[1:], len(rows)]) for x, y in connect(n[a:b], maps[a:b])]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64").drop_duplicates()

    rows = docs.select("doc_id", "text").na.drop().mapInPandas(first_runs, "run long, doc_id long")
    met = rows.repartition("run").sortWithinPartitions("run", "doc_id").mapInPandas(meetings, "meeting long, doc_id long").distinct()
    path = work_dir(docs.sparkSession, "meetings")
    met.join(sizes.select("doc_id", "n_runs"), "doc_id").write.parquet(path)
    met = docs.sparkSession.read.parquet(path)
    large = F.broadcast(met.groupBy("meeting").agg(F.sum("n_runs").alias("all_runs")).filter(F.col("all_runs") > TILE_RUNS).select("meeting"))
    tiled = _tiles(met.join(large, "meeting", "left_semi").withColumnRenamed("meeting", "candidates")).select(F.col("tile").alias("meeting"), "doc_id")
    met = met.join(large, "meeting", "left_anti").select("meeting", "doc_id").unionByName(tiled)
    known = met.join(sizes.select("doc_id", "n_runs", "bitmap"), "doc_id")
    return known.repartition("meeting").sortWithinPartitions("meeting", "n_runs").mapInPandas(join, "a long, b long").distinct()


def _tiles(members: DataFrame) -> DataFrame:
    """Deal the sets of each candidate group (doc_id, n_runs, candidates) to tiles: adds ``tile``."""
    # sets that can be linked lie in the same size band or in neighbouring ones
    banded = members.withColumn("band", F.floor(F.log(F.col("n_runs").cast("double")) / np.log(100 / PERCENT) + 1e-9))
    total = banded.groupBy("candidates").agg(F.sum("n_runs").alias("all_runs"))
    in_band = banded.groupBy("candidates", "band").agg(F.ceil(F.sum("n_runs") * 2 / TILE_RUNS).cast("int").alias("shares"))
    next_band = in_band.select("candidates", (F.col("band") - 1).alias("band"), F.col("shares").alias("above"))
    last_band = in_band.select("candidates", (F.col("band") + 1).alias("band"), F.col("shares").alias("below"))
    spread = banded.join(total, "candidates")
    small = spread.filter(F.col("all_runs") <= TILE_RUNS).select("doc_id", F.xxhash64("candidates").alias("tile"))
    large = spread.filter(F.col("all_runs") > TILE_RUNS)
    for part in (in_band, next_band, last_band):
        large = large.join(part, ["candidates", "band"], "left")
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")
    up_to = lambda n: F.when(F.coalesce(n, F.lit(0)) > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    key = lambda band, low, high_band, high: F.xxhash64("candidates", band, low, high_band, high)
    band = F.col("band")
    # a share meets every share of its own band, of the band above and of the one below
    same = F.transform(up_to(F.col("shares")), lambda s: key(band, F.least(share, s), band, F.greatest(share, s)))
    above = F.transform(up_to(F.col("above")), lambda s: key(band, share, band + 1, s))
    below = F.transform(up_to(F.col("below")), lambda s: key(band - 1, s, band, share))
    return small.unionByName(large.select("doc_id", F.explode(F.concat(same, above, below)).alias("tile")))


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): n_runs, the size of its set, and component_id.

    ``component_id`` is the least doc_id that links reach from the document,
    which may be its own.  Null text and text without words have an empty set,
    linked with nothing.  doc_id must be unique and not null.
    """
    spark, root = docs.sparkSession, work_dir(docs.sparkSession, "similar")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            sets = run_sets(batch["text"].fillna("").tolist())
            with np.errstate(over="ignore"):
                prints = [(int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(_mix(s)).view(np.int64))) for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_runs": [len(s) for s in sets], "p": [p for p, _ in prints], "q": [q for _, q in prints], "bitmap": [bitmap(s).tobytes() for s in sets]})

    docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(measure, "doc_id long, n_runs long, p long, q long, bitmap binary").write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    # equal sets are one from here on, under their least doc_id
    distinct = sizes.filter("n_runs > 0").groupBy("n_runs", "p", "q").agg(F.min("doc_id").alias("first"))
    copies = sizes.join(distinct, F.col("doc_id") == F.col("first"), "left_anti").select("doc_id")
    copies.write.parquet(f"{root}/copies")
    copies = spark.read.parquet(f"{root}/copies")
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    candidates = connected_components(_possible_links(docs.select(F.col("doc_id").cast("long"), "text").join(copies, "doc_id", "left_anti"), sizes))
    members = distinct.join(candidates, F.col("first") == F.col("id")).select(F.col("first").alias("doc_id"), "n_runs", F.col("component").alias("candidates"))
    _tiles(members).write.parquet(f"{root}/tiles")
    tiles = spark.read.parquet(f"{root}/tiles")

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"tile": batch["tile"], "doc_id": batch["doc_id"], "runs": [s.tobytes() for s in run_sets(batch["text"].tolist())]})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(n=rows["runs"].map(len) // 8).sort_values("n")
        ids, sets = rows["doc_id"].to_numpy(), [np.frombuffer(r, np.uint64) for r in rows["runs"]]
        links = connect(rows["n"].to_numpy(), [bitmap(s) for s in sets], sets)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    if tiles.count() <= BROADCAST_ROWS:
        tiles = F.broadcast(tiles)
    loaded = docs.select(F.col("doc_id").cast("long"), "text").join(tiles, "doc_id").mapInPandas(load, "tile long, doc_id long, runs binary")
    links = loaded.groupBy("tile").applyInPandas(link, "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "first")
    named = distinct.join(groups, "first", "left").select("n_runs", "p", "q", F.coalesce("component", "first").alias("component_id"))
    return sizes.drop("bitmap").join(named, ["n_runs", "p", "q"], "left").select("doc_id", "n_runs", F.coalesce("component_id", "doc_id").alias("component_id"))

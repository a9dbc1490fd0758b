"""Customer master history equals a brute-force merge of consecutive equal versions."""

import datetime as dt
from itertools import groupby

import duckdb
import pytest

from clvforge import jobs
from clvforge.functions.sqltext import dimension, squish
from clvforge.operators import cleaning
from clvforge.sources import schemas


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_history_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = duckdb.sql(f"""
        SELECT DISTINCT customer_id, {squish('nfc_normalize(full_name)')} AS full_name,
               {dimension('acquisition_channel')} AS acquisition_channel, {dimension('state')} AS state,
               registration_date, updated_at
        FROM read_parquet('{folder}/buyers.parquet')
    """).fetchall()
    expected = []
    for cid, versions in groupby(sorted(rows, key=lambda r: (r[0], r[5])), key=lambda r: r[0]):
        kept = []
        for v in versions:
            if kept and kept[-1][1:5] == v[1:5]:
                continue
            kept.append(v)
        for i, v in enumerate(kept):
            nxt = kept[i + 1][5] if i + 1 < len(kept) else None
            expected.append((cid, *v[1:5], v[5], nxt, nxt is None))
    got = [tuple(r) for r in jobs.customer_master_history(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_first_version_without_any_value_is_kept(spark):
    rows = [(1, None, None, None, None, dt.datetime(2024, 1, 1)), (2, "A", None, None, None, dt.datetime(2024, 1, 1))]
    history = cleaning.customer_master_history(spark.createDataFrame(rows, schemas.BUYERS))
    assert sorted(r["customer_id"] for r in history.filter("is_current").collect()) == [1, 2]


def test_late_version_between_two_equal_ones_splits_them(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    versions = [(1, "A", "WEB", None, None, day(1)), (1, "A", "WEB", None, None, day(5)), (2, "C", None, None, None, day(2))]
    late = [(1, "B", "WEB", None, None, day(3)), (3, "D", None, None, None, day(4))]
    table = lambda rows: spark.createDataFrame(rows, schemas.BUYERS)
    merged = cleaning.merge_customer_history(cleaning.customer_history_table(table(versions)), table(late))
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, cleaning.customer_history_table(table(versions + late)).collect()), key=repr)
    assert [(r.full_name, r.valid_from.day, r.is_current) for r in merged.filter("customer_id = 1").orderBy("valid_from").collect()] == [
        ("A", 1, False), ("B", 3, False), ("A", 5, True),
    ]

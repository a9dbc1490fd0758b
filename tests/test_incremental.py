"""Incremental profile merges: each load day merged in order ends equal to the
profile computed from scratch, re-sent purchases replace earlier versions, and
a stopped run resumes without double counting."""

import datetime as dt
import tempfile
from decimal import Decimal

from clvforge.operators import cleaning
from clvforge.operators.profile import customer_profile
from clvforge.plans import incremental as inc
from clvforge.sources import schemas


def _ts(day, hour=9):
    return dt.datetime(2024, 3, day, hour)


def _d(s):
    return dt.date.fromisoformat(s)


# Made-up purchase log over five load days, with re-sends that move a purchase
# to another customer, change its date at the customer's extremes, blank its
# amount, exact copies, and a NULL customer id.
ROWS = [
    # day 1
    (1, 10, _d("2024-01-05"), Decimal("100.00"), "Books", _ts(1)),
    (2, 10, _d("2024-02-01"), Decimal("50.00"), "Home", _ts(1)),
    (3, 20, _d("2024-01-10"), Decimal("70.00"), "Books", _ts(1)),
    (4, None, _d("2024-01-11"), Decimal("5.00"), "Books", _ts(1)),
    (5, 30, None, Decimal("9.99"), "Toys", _ts(1)),
    (5, 30, None, Decimal("9.99"), "Toys", _ts(1)),
    # day 2: a new customer, and purchase 1 re-sent with a later date (10's first date moves)
    (6, 40, _d("2024-02-10"), Decimal("12.00"), "Home", _ts(2)),
    (1, 10, _d("2024-01-20"), Decimal("100.00"), "Books", _ts(2)),
    # day 3: purchase 3 moves from customer 20 (who then has no purchases) to 40; amount blanked
    (3, 40, _d("2024-01-10"), None, "Books", _ts(3)),
    (7, None, _d("2024-03-01"), Decimal("1.00"), "Books", _ts(3)),
    # day 4: two versions on the same day, the later wins; an exact copy of a new purchase
    (2, 10, _d("2024-02-01"), Decimal("55.00"), "Home", _ts(4, 8)),
    (2, 10, _d("2024-02-03"), Decimal("60.00"), "Home", _ts(4, 17)),
    (8, 50, _d("2024-03-02"), Decimal("-20.00"), "Home", _ts(4)),
    (8, 50, _d("2024-03-02"), Decimal("-20.00"), "Home", _ts(4)),
    # day 5: the NULL-customer purchase re-sent to a known customer; 5 gets a date
    (4, 30, _d("2024-01-11"), Decimal("5.00"), "Books", _ts(5)),
    (5, 30, _d("2024-01-02"), Decimal("9.99"), "Toys", _ts(5)),
]


def _purchases(spark, rows=ROWS):
    return spark.createDataFrame(rows, schemas.PURCHASES)


def _expected(spark, rows=ROWS):
    return sorted(map(tuple, customer_profile(cleaning.load_purchases(_purchases(spark, rows))).collect()), key=repr)


def _table():
    return tempfile.mkdtemp(prefix="profile-upsert-test-") + "/table"


def _got(spark, table):
    return sorted(map(tuple, inc.current_profile(spark, table).collect()), key=repr)


def test_each_day_merged_equals_full_profile(spark):
    table = _table()
    done = inc.merge_pending(spark, table, _purchases(spark))
    assert done == [20240301, 20240302, 20240303, 20240304, 20240305]
    assert _got(spark, table) == _expected(spark)


def test_every_intermediate_commit_equals_profile_of_its_prefix(spark):
    table = _table()
    for n in range(1, 6):
        inc.merge_pending(spark, table, _purchases(spark), stop_after=1)
        prefix = [r for r in ROWS if r[5].day <= n]
        assert _got(spark, table) == _expected(spark, prefix), f"after day {n}"


def test_restart_after_stop_and_a_half_written_batch(spark):
    table = _table()
    assert inc.merge_pending(spark, table, _purchases(spark), stop_after=2) == [20240301, 20240302]
    # A crash while writing day 3: its state slice exists, its commit marker does not.
    junk = [(99, 10, _d("2024-01-01"), Decimal("999.00"), _ts(3), 20240303)]
    spark.createDataFrame(junk, inc.T.StructType([*inc.STATE_SCHEMA, inc.T.StructField("batch", inc.T.LongType())])).write.mode("overwrite").parquet(f"{table}/tx/since=20240303")
    assert inc.committed_batches(spark, table) == [20240301, 20240302]
    assert inc.merge_pending(spark, table, _purchases(spark)) == [20240303, 20240304, 20240305]
    assert _got(spark, table) == _expected(spark)
    # Running again merges nothing and changes nothing.
    assert inc.merge_pending(spark, table, _purchases(spark)) == []
    assert _got(spark, table) == _expected(spark)


def test_every_load_day_of_the_sample_is_a_commit_across_a_stop(spark, sf0001):
    from clvforge.sources.tables import read_table

    purchases = read_table(spark, sf0001, "purchases")
    table = _table()
    days = inc.pending_batches(spark, table, purchases)
    assert inc.merge_pending(spark, table, purchases, stop_after=len(days) // 2) == days[: len(days) // 2]
    assert inc.merge_pending(spark, table, purchases) == days[len(days) // 2 :]
    expected = sorted(map(tuple, customer_profile(cleaning.load_purchases(purchases)).collect()), key=repr)
    assert _got(spark, table) == expected


def test_rows_that_come_after_their_day_was_merged(spark):
    table = _table()
    early = [r for r in ROWS if r[5] < _ts(4, 9)]
    assert inc.merge_pending(spark, table, _purchases(spark, early))[-1] == 20240304
    rest_of_day = [r for r in ROWS if r[5].day <= 4]
    assert inc.merge_pending(spark, table, _purchases(spark, rest_of_day)) == [20240305]
    assert _got(spark, table) == _expected(spark, rest_of_day)
    assert inc.merge_pending(spark, table, _purchases(spark)) == [20240306]
    assert _got(spark, table) == _expected(spark)
    assert inc.merge_pending(spark, table, _purchases(spark)) == []


def test_changes_are_stored_per_purchase_version(spark):
    table = _table()
    same_day = [(t, 10, _d("2024-01-05"), Decimal("1.50"), "Books", _ts(1)) for t in (1, 2, 3)]  # made up
    inc.merge_pending(spark, table, _purchases(spark, same_day))
    stored = spark.read.parquet(f"{table}/changes").select("n_rows", "n_amounts", "revenue").collect()
    assert sorted(map(tuple, stored)) == [(1, 1, Decimal("1.50"))] * 3
    assert _got(spark, table) == _expected(spark, same_day)

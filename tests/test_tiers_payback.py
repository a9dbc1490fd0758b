"""Value tiers, their year-to-year migration and channel payback against
brute-force computations on small hand-made tables (all names and amounts
are made up for the tests)."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from clvforge.plans import acquisition, concentration
from clvforge.sources import schemas

T0 = dt.datetime(2025, 1, 1)
CHANNELS = ["DIRECT", "EMAIL", "SOCIAL"]


def _base(seed: int, n_customers: int, n_tx: int):
    rng = random.Random(seed)
    customers = []
    for cid in range(1, n_customers + 1):
        channel = rng.choice(CHANNELS + [None])
        reg = dt.date(2024, rng.randint(1, 6), rng.randint(1, 28)) if rng.random() > 0.1 else None
        customers.append((cid, f"Customer {cid}", channel, "CA", reg, T0))
    tx = []
    for tid in range(1, n_tx + 1):
        # Ids above n_customers are purchases of unknown customers; None is a missing id.
        cid = rng.choice([*range(1, n_customers + 6), None])
        day = dt.date(2023, 12, 1) + dt.timedelta(days=rng.randint(0, 420))
        # Few distinct amounts, so spend ties are common; some refunds and missing amounts.
        amount = rng.choice(["10.00", "25.50", "25.50", "100.00", "-30.00", "0.00", None])
        tx.append((tid, cid, day, Decimal(amount) if amount else None, "HOME", T0))
    return customers, tx


def _spend_by_customer(customers, tx):
    known = {c[0] for c in customers}
    spend = {}
    for _, cid, _, amount, _, _ in tx:
        if cid in known:
            spend.setdefault(cid, None)
            if amount is not None:
                spend[cid] = (spend[cid] or Decimal(0)) + amount
    return {cid: s for cid, s in spend.items() if s is not None}


def _round_half_up(x: Decimal, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(x.quantize(q, rounding="ROUND_HALF_UP"))


def _tiers_brute(customers, tx):
    spend = _spend_by_customer(customers, tx)
    order = sorted(spend, key=lambda c: (-spend[c], c))
    n = len(order)
    cuts = [("top_1pct", 1, math.ceil(n * 1 / 100)), ("top_5pct", 5, math.ceil(n * 5 / 100)), ("top_20pct", 20, math.ceil(n * 20 / 100))]
    label = {}
    for pos, cid in enumerate(order, start=1):
        label[cid] = next((name for name, _, cut in cuts if pos <= cut), "rest")
    total = sum(spend.values(), Decimal(0))
    out = []
    for name, share in [("top_1pct", 1), ("top_5pct", 5), ("top_20pct", 20), ("rest", 100)]:
        members = [spend[c] for c in order if label[c] == name]
        rev = sum(members, Decimal(0))
        out.append((
            name,
            share,
            len(members),
            float(rev),
            _round_half_up(100 * rev / total, 1) if total != 0 else None,
            float(min(members)) if members else None,
            float(max(members)) if members else None,
        ))
    return out


@pytest.mark.parametrize("seed,n_customers,n_tx", [(1, 3, 10), (2, 60, 400), (3, 250, 1500)])
def test_value_tiers_match_brute_force(spark, seed, n_customers, n_tx):
    customers, tx = _base(seed, n_customers, n_tx)
    got = concentration.value_tiers(
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(tx, schemas.TRANSACTIONS),
        rows_per_bucket=7,
    ).collect()
    assert [tuple(r) for r in got] == _tiers_brute(customers, tx)


def _payback_brute(customers, tx, spend_rows):
    out = []
    for channel, month, spend in spend_rows:
        key = channel.upper()
        members = {c[0] for c in customers if c[2] == key and c[4] is not None and c[4].replace(day=1) == month}
        by_k = {}
        for _, cid, day, amount, _, _ in tx:
            if cid in members and day >= month and amount is not None:
                k = (day.year - month.year) * 12 + day.month - month.month
                by_k[k] = by_k.get(k, Decimal(0)) + amount
        cum, first = Decimal(0), None
        for k in sorted(by_k):
            cum += by_k[k]
            if first is None and cum >= spend:
                first = k
        if spend <= 0:
            first = 0
        out.append((channel, month, float(spend), len(members), float(sum(by_k.values(), Decimal(0))), first))
    return sorted(out)


def test_channel_payback_matches_brute_force(spark):
    customers, tx = _base(4, 120, 900)
    spend_rows = [
        (channel.title(), dt.date(2024, m, 1), Decimal(amount))
        for channel in CHANNELS
        for m, amount in [(1, "0.00"), (2, "150.00"), (3, "400.00"), (4, "1000000.00"), (5, "60.00")]
    ]
    got = acquisition.channel_payback_months(
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(tx, schemas.TRANSACTIONS),
        spark.createDataFrame(spend_rows, schemas.CHANNEL_SPEND),
    ).collect()
    expected = _payback_brute(customers, tx, spend_rows)
    assert sorted(tuple(r) for r in got) == expected
    # The set-up gives cohorts that pay back, ones that never do and free ones.
    paid = [r[5] for r in expected]
    assert any(p is None for p in paid) and any(p is not None and p > 0 for p in paid) and 0 in paid


def _migration_brute(customers, tx):
    known = {c[0] for c in customers}
    spend = {}
    for _, cid, day, amount, _, _ in tx:
        if cid in known:
            key = (cid, day.year)
            spend.setdefault(key, None)
            if amount is not None:
                spend[key] = (spend[key] or Decimal(0)) + amount
    tiers = {}
    years = sorted({y for (_, y), s in spend.items() if s is not None})
    for y in years:
        order = sorted((c for (c, yy), s in spend.items() if yy == y and s is not None), key=lambda c: (-spend[(c, y)], c))
        n = len(order)
        for pos, cid in enumerate(order, start=1):
            tiers[(cid, y)] = next(
                (name for name, share in [("top_1pct", 1), ("top_5pct", 5), ("top_20pct", 20)] if pos <= math.ceil(n * share / 100)),
                "rest",
            )
    counts = {}
    for y in years:
        if y + 1 not in years:
            continue
        ids = {c for (c, yy) in tiers if yy in (y, y + 1)}
        for cid in ids:
            key = (y, y + 1, tiers.get((cid, y), "none"), tiers.get((cid, y + 1), "none"))
            counts[key] = counts.get(key, 0) + 1
    return sorted((*k, v) for k, v in counts.items())


def test_value_tier_migration_matches_brute_force(spark):
    customers, tx = _base(5, 300, 2500)
    got = concentration.value_tier_migration(
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(tx, schemas.TRANSACTIONS),
        rows_per_bucket=11,
    ).collect()
    expected = _migration_brute(customers, tx)
    assert sorted(tuple(r) for r in got) == expected
    assert {r[0] for r in expected} == {2023, 2024}


def test_cohort_payback_curve_matches_brute_force(spark):
    customers, tx = _base(6, 120, 900)
    spend_rows = [
        (channel.title(), dt.date(y, m, 1), Decimal(amount))
        for channel in CHANNELS
        # The last cohort starts after the latest purchase and gets no rows.
        for y, m, amount in [(2024, 1, "0.00"), (2024, 3, "400.00"), (2024, 6, "75.25"), (2025, 6, "10.00")]
    ]
    got = acquisition.cohort_payback_curve(
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(tx, schemas.TRANSACTIONS),
        spark.createDataFrame(spend_rows, schemas.CHANNEL_SPEND),
    ).collect()
    last = max(day for _, _, day, _, _, _ in tx)
    expected = []
    for channel, month, spend in spend_rows:
        members = {c[0] for c in customers if c[2] == channel.upper() and c[4] is not None and c[4].replace(day=1) == month}
        span = (last.year - month.year) * 12 + last.month - month.month
        cum = Decimal(0)
        for k in range(0, span + 1):
            rev = sum(
                (a for _, cid, day, a, _, _ in tx
                 if cid in members and a is not None and (day.year - month.year) * 12 + day.month - month.month == k),
                Decimal(0),
            )
            cum += rev
            share = _round_half_up(100 * cum / spend, 1) if spend != 0 else None
            expected.append((channel, month, k, len(members), spend, float(rev), float(cum), share))
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert not any(r[1] == dt.date(2025, 6, 1) for r in got)

"""Exact rounding of ratios against Python's exact fractions."""

import random
from decimal import Decimal
from fractions import Fraction


from clvforge.functions.exact import round_ratio


def half_away(fr: Fraction, places: int) -> float:
    scaled = abs(fr) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    value = Fraction(whole, 10 ** places) * (1 if fr >= 0 else -1)
    return float(Decimal(value.numerator) / Decimal(value.denominator)) if value else 0.0


def test_round_ratio_matches_exact_fractions(spark):
    rnd = random.Random(5)
    cases = []
    for _ in range(3000):
        n = Decimal(rnd.randint(-10**7, 10**7)) / 100
        d = rnd.choice([1, 2, 3, 4, 7, 8, 16, 200, 400, 1000, rnd.randint(1, 10**6)]) * rnd.choice([1, -1])
        cases.append((n, d))
    cases += [(Decimal("1.005"), 1), (Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.00"), 3)]
    df = spark.createDataFrame(cases, "n decimal(18,2), d bigint")
    for places in (0, 1, 2):
        got = df.select(round_ratio("n", "d", places).alias("r")).collect()
        for (n, d), row in zip(cases, got):
            assert row["r"] == half_away(Fraction(n) / d, places), (n, d, places)


def test_round_ratio_null_and_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 0), (None, 2), (Decimal("1.00"), None)], "n decimal(18,2), d bigint")
    assert [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()] == [None, None, None]

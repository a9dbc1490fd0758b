"""Held-out evaluation of churn probabilities against all-pairs counting on
hand-made scores (all ids, channels and scores are made up for the tests)."""

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from clvforge.plans import models


def _round(x: Fraction) -> float:
    """Half away from zero to 4 places (all values here are non-negative)."""
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def _brute(rows, threshold):
    """rows: (channel, probability, churned); AUC by comparing every pair."""
    def metrics(part):
        pos = [p for _, p, y in part if y == 1]
        neg = [p for _, p, y in part if y == 0]
        auc = None
        if pos and neg:
            wins = sum(Fraction(1) if a > b else Fraction(1, 2) if a == b else Fraction(0) for a in pos for b in neg)
            auc = _round(wins / (len(pos) * len(neg)))
        tp = sum(1 for _, p, y in part if y == 1 and p >= threshold)
        fp = sum(1 for _, p, y in part if y == 0 and p >= threshold)
        tn = sum(1 for _, p, y in part if y == 0 and p < threshold)
        precision = _round(Fraction(tp, tp + fp)) if tp + fp else None
        recall = _round(Fraction(tp, len(pos))) if pos else None
        return (len(part), len(pos), auc, precision, recall, _round(Fraction(tp + tn, len(part))))

    channels = sorted({c for c, _, _ in rows})
    out = [(c, *metrics([r for r in rows if r[0] == c])) for c in channels]
    return out + [(None, *metrics(rows))]


@pytest.mark.parametrize("seed", [1, 2])
def test_classifier_evaluation_matches_pair_counting(spark, seed):
    rng = random.Random(seed)
    scored, outcomes, customers, expected_rows = [], [], [], []
    for cid in range(1, 400):
        channel = rng.choice(["DIRECT", "EMAIL", None])
        # Coarse probabilities, so ties between churned and retained customers are common.
        prob = rng.choice([0.1, 0.3, 0.5, 0.5, 0.7, 0.9])
        churned = 1 if rng.random() < prob else 0
        is_test = cid % 3 != 0
        scored.append((cid, prob, is_test))
        outcomes.append((cid, churned))
        customers.append((cid, channel))
        if is_test:
            expected_rows.append((channel or "UNKNOWN", prob, churned))
    # A group with only retained customers has no AUC.
    scored.append((1000, 0.2, True))
    outcomes.append((1000, 0))
    customers.append((1000, "SOCIAL"))
    expected_rows.append(("SOCIAL", 0.2, 0))
    got = models.classifier_evaluation(
        spark.createDataFrame(scored, "customer_id long, churn_probability double, is_test boolean"),
        spark.createDataFrame(outcomes, "customer_id long, churned_next_year int"),
        spark.createDataFrame(customers, "customer_id long, acquisition_channel string"),
        rows_per_bucket=5,
    ).collect()
    assert [tuple(r) for r in got] == _brute(expected_rows, 0.5)

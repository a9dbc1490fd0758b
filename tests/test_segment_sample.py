"""The stratified customer sample."""

from collections import Counter

from clvforge import jobs
from clvforge.plans import rfm, segments


def test_sample_takes_its_share_of_every_segment(spark, sf0001):
    tx = jobs.clean_tx(spark, sf0001)
    sizes = Counter(r[0] for r in rfm.rfm_scores(tx, rfm.LATEST).select("customer_segment").collect())
    drawn = segments.sample_customers_by_segment(tx, rfm.LATEST, fraction=0.1).collect()
    assert Counter(r.customer_segment for r in drawn) == {s: max(1, int(0.1 * n + 0.5)) for s, n in sizes.items()}
    assert len({r.customer_id for r in drawn}) == len(drawn)

"""Score percentiles and cohort medians against numpy."""

from __future__ import annotations

import numpy as np

from graphloom.plans.fraud.analytics import cohort_compare_df
from graphloom.plans.fraud.gates import score_distribution_df


def test_percentiles_and_cohorts(spark):
    rng = np.random.default_rng(9)
    scores = rng.gamma(2.0, size=90).round(2)
    fraud = [[True, False, False, None][i % 4] for i in range(90)]
    gold = spark.createDataFrame([(i, float(s), float(i % 7), i % 5, i % 3, i) for i, s in enumerate(scores)],
                                 "account_id long, risk_score double, similarity_score double, inbound_transfer_events long, "
                                 "txn_count_30d long, distinct_counterparty_count long")
    rows = {r["metric"]: tuple(r[1:]) for r in score_distribution_df(gold, ["risk_score", "txn_count_30d"]).collect()}
    shares = [0, 0.25, 0.5, 0.75, 0.9, 0.99, 1]
    assert np.allclose(rows["risk_score"], np.quantile(scores, shares))
    assert np.allclose(rows["txn_count_30d"], np.quantile([i % 3 for i in range(90)], shares))

    # accounts without a label are a cohort of their own
    labels = spark.createDataFrame([(i, f) for i, f in enumerate(fraud) if f is not None], "account_id long, is_fraud boolean")
    got = {r["is_fraud"]: r for r in cohort_compare_df(gold, labels).collect()}
    assert got.keys() == {True, False, None}
    for cohort, row in got.items():
        own = [i for i, f in enumerate(fraud) if f is cohort]
        want = (len(own), scores[own].mean(), np.median(scores[own]), np.mean([i % 7 for i in own]), np.mean([i % 5 for i in own]),
                np.mean([i % 3 for i in own]), np.mean(own))
        assert np.allclose(tuple(row[1:]), want)

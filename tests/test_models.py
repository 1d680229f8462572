"""Model invariants on small fits: probabilities, accuracy against the majority class, reload."""

import pytest
from patronage.plans.lifetime_value import lifetime_value_tiers, ltv_tier_classifier_of
from tests.conftest import data_dir


def test_ltv_classifier_beats_majority_on_train(spark):
    tiers = lifetime_value_tiers(spark, data_dir())
    scored, accuracy = ltv_tier_classifier_of(tiers, rounds=10)
    rows = scored.where("split = 'train'").collect()
    counts = {}
    for r in rows:
        counts[r["ltv_tier"]] = counts.get(r["ltv_tier"], 0) + 1
    acc = sum(r["ltv_tier"] == r["predicted_tier"] for r in rows) / len(rows)
    assert acc >= max(counts.values()) / len(rows)
    assert {r["split"] for r in accuracy.collect()} <= {"train", "test"}

"""Test that the sampling exponent meets its constraints and the mixture matches the source weights."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from rowtide.llm.mixing import MixtureConfig, choose_exponent, plan_mixture
from tests.llm.corpora import create_df
from tests.support import to_multiset, to_dicts

SIZES = [10, 100, 100, 10_000]


def compute_entropy_and_epochs(exponent):
    weights = [
        size**exponent / sum(other**exponent for other in SIZES) for size in SIZES
    ]
    entropy = -sum(weight * math.log(weight, len(SIZES)) for weight in weights)
    return entropy, max(
        weight * sum(SIZES) / size for weight, size in zip(weights, SIZES)
    )


def choose_exponent_for_sizes(sizes=SIZES, **settings):
    return choose_exponent(
        *np.unique(sizes, return_counts=True), sum(sizes), MixtureConfig(**settings)
    )


def test_exponent_meets_binding_constraint():
    assert compute_entropy_and_epochs(
        choose_exponent_for_sizes(target_entropy=0.7, max_epochs=1000)
    )[0] == pytest.approx(0.7)
    assert compute_entropy_and_epochs(
        choose_exponent_for_sizes(target_entropy=0.7, max_epochs=3)
    )[1] == pytest.approx(3)
    assert (
        choose_exponent_for_sizes(target_entropy=0.01)
        == choose_exponent_for_sizes([5, 5])
        == choose_exponent_for_sizes([5])
        == 1
    )
    assert choose_exponent_for_sizes(
        target_entropy=1, max_epochs=1000
    ) == pytest.approx(0, abs=1e-6)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent_for_sizes(max_epochs=0.5)


def test_each_source_fills_its_token_quota_in_epoch_order(spark, as_if_large):
    sources = ["hot"] * 900 + ["small"] * 60 + [None] * 40
    rows = [
        {"doc_id": n, "text": "w " * (1 + n % 9), "source": source}
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        rows[0],
        rows[-1],
        {"doc_id": -1, "source": "blank"},
        {"doc_id": -2, "text": " ", "source": "hot"},
    ]
    config = MixtureConfig(budget=4000, target_entropy=0.8, block_tokens=25)
    plan = plan_mixture(create_df(spark, rows + edge_case_rows), config).toArrow()
    assert to_multiset(plan) == to_multiset(
        plan_mixture(create_df(spark, rows[::-1]).repartition(3), config)
    )

    samples_by_source = defaultdict(list)
    token_counts = Counter()
    for sample in sorted(
        to_dicts(plan), key=lambda sample: (sample["position"], sample["token_offset"])
    ):
        samples_by_source[sample["source"]].append(sample)
    for row in rows:
        token_counts[row["source"]] += len(row["text"].split())
    raw_weights = {
        source: size ** plan["exponent"][0].as_py()
        for source, size in token_counts.items()
    }
    weights = {
        source: raw_weight / sum(raw_weights.values())
        for source, raw_weight in raw_weights.items()
    }
    assert {
        source: samples[0]["weight"] for source, samples in samples_by_source.items()
    } == pytest.approx(weights)
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.8)

    for source, samples in samples_by_source.items():
        offsets = list(
            accumulate((sample["n_tokens"] for sample in samples), initial=0)
        )
        assert [sample["token_offset"] for sample in samples] == offsets[:-1]
        assert offsets[-2] < round(4000 * weights[source]) <= offsets[-1]
        doc_count = sources.count(source)
        assert [sample["epoch"] for sample in samples] == [
            i // doc_count for i in range(len(samples))
        ]
        assert len({(sample["doc_id"], sample["epoch"]) for sample in samples}) == len(
            samples
        )
        assert all(0 <= sample["position"] < 1 for sample in samples)
    doc_order = [sample["doc_id"] for sample in samples_by_source["small"]]
    assert (
        len(samples_by_source["hot"]) < 900
        and len(doc_order) > 120
        and doc_order[:60] != doc_order[60:120]
    )

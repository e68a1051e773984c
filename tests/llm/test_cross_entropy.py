"""Test that losses from sharded counts match leave-one-out reference n-gram models."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest

from rowtide.llm.cross_entropy import cross_entropy_difference
from rowtide.llm.queries import likeness_to_good_documents
from rowtide.session import MIN_ROWS_PER_SLICE, settings
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, make_documents, read_rows
from tests.support import to_dicts, get_executed_plan, to_mapping

HOT_KEY_ROW_COUNT = MIN_ROWS_PER_SLICE.default + 1


def reference_tokens(text):
    tokens = re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text or "")
    return ["".join(char.lower()[0] for char in token) for token in tokens] + ["</s>"]


def reference_ngrams(text, n):
    padded = ["<s>"] * (n - 1) + reference_tokens(text)
    return list(zip(*(padded[shift:] for shift in range(n))))


def reference_loss(text, training_texts, order, vocabulary_size, backoff=0.4):
    probs = [1 / vocabulary_size] * len(reference_tokens(text))
    for n in range(1, order + 1):
        ngram_counts = Counter(
            ngram
            for training_text in training_texts
            for ngram in reference_ngrams(training_text, n)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        probs = [
            (
                (1 - backoff) * ngram_counts[ngram] / context_counts[ngram[:-1]]
                + backoff * lower_order_prob
                if context_counts[ngram[:-1]]
                else lower_order_prob
            )
            for ngram, lower_order_prob in zip(reference_ngrams(text, n), probs)
        ]
    return -sum(map(math.log2, probs)) / len(probs)


def random_text(seed, vocabulary, num_words):
    return " ".join(random.Random(seed).choices(vocabulary.split(), k=num_words))


@pytest.mark.parametrize(
    ("order", "block_bytes", "target", "hot_ids"),
    [
        (1, 10**6, {0, 4}, []),
        (2, 10**6, set(), []),
        (3, 150, {1, 2, 40}, []),
        (2, 500, {1, 2}, [2, 3, None]),
    ],
)
def test_losses_match_reference_models(spark, order, block_bytes, target, hot_ids):
    rows = make_documents(
        [
            *(random_text(seed, "a B b c, d e", 3 * seed) for seed in range(12)),
            "a " * 400,
            *EDGE_CASE_TEXTS,
        ]
    )
    rows += [rows[2], {"doc_id": None, "text": "a b c"}, {"doc_id": 4, "text": "c b a"}]
    rows += [
        {"doc_id": doc_id, "text": "a d " * (n % 7)}
        for doc_id in hot_ids
        for n in range(HOT_KEY_ROW_COUNT)
    ]
    target_df = create_df(
        spark, [{"doc_id": doc_id} for doc_id in [*target, *target, None]], "labels"
    )
    scores = to_dicts(
        cross_entropy_difference(
            create_df(spark, rows), target_df, order, block_bytes=block_bytes
        )
    )

    vocabulary_size = len(
        {token for row in rows for token in reference_tokens(row["text"])}
    )
    expected = []
    for index, row in enumerate(rows):
        training_rows = rows[:index] + rows[index + 1 :]
        training_sets = (
            [
                doc["text"]
                for doc in training_rows
                if (doc["doc_id"] in target) == is_target
            ]
            for is_target in (True, False)
        )
        losses = [
            reference_loss(row["text"], texts, order, vocabulary_size)
            for texts in training_sets
        ]
        metadata = (
            row["doc_id"],
            row["doc_id"] in target,
            len(reference_tokens(row["text"])),
        )
        expected.append((*metadata, *losses, losses[0] - losses[1]))
    actual = [tuple(score.values()) for score in scores]
    sorted_results = (
        sorted(results, key=lambda row: (str(row[:3]), round(row[-1], 6)))
        for results in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row == pytest.approx(expected_row)


def test_unlabelled_in_domain_documents_score_lowest_and_shuffle_is_reused(spark):
    topics = [
        "the court held that a contract binds",
        "the oven bakes a cake with sugar",
    ]
    docs = create_df(
        spark,
        make_documents(
            random_text(seed, topics[seed % 4 > 0], 60) for seed in range(80)
        ),
    )
    scored = cross_entropy_difference(docs, docs.filter("doc_id % 8 = 0"))
    scores = to_mapping(scored, "doc_id", "score")
    assert (
        max(scores[doc_id] for doc_id in range(4, 80, 8))
        < 0
        < min(scores[doc_id] for doc_id in scores if doc_id % 4)
    )
    assert "ReusedExchange" in get_executed_plan(scored)


@pytest.mark.parametrize(
    "text", ["'one text'", "string(id)"], ids=["copies", "distinct_texts"]
)
def test_hot_doc_id_does_not_cause_shuffle_skew(spark, event_log, text):
    docs = spark.range(6_000, numPartitions=4).selectExpr(
        "7L AS doc_id", f"{text} AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scored = cross_entropy_difference(docs, docs, block_bytes=4096)
        tasks = event_log.tasks_of(scored.write.format("noop").mode("append").save)
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for _, metrics in tasks
        )
        < 3_000
    )


def test_low_quality_sample_documents_score_above_high_quality_ones(
    spark, medium_tables
):
    scores = to_mapping(
        likeness_to_good_documents(spark, medium_tables), "doc_id", "score"
    )
    labels = read_rows(medium_tables, "labels")
    low_quality_scores, high_quality_scores = (
        [scores[label["doc_id"]] for label in labels if label["quality"] == quality]
        for quality in (0, 1)
    )
    assert (
        fmean(
            low_quality > high_quality
            for low_quality in low_quality_scores
            for high_quality in high_quality_scores
        )
        > 0.8
    )

"""Test quality signals against reference counts, and host filtering by failure rate. The low-quality text is synthetic."""

import random
import re
from collections import Counter
from statistics import fmean

import pytest

from rowtide.llm.quality import assess_quality, fit_prior, compute_quality_signals
from rowtide.llm.queries import document_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    make_documents,
    prose,
    read_rows,
    write_tables,
)
from tests.support import to_multiset, to_dicts, get_executed_plan, to_mapping


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_counts_match_reference(spark, small_tables, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "\r\n", "é\t"], k=size))
        for size in range(120)
    ]
    # 250,000 trigrams are enough to cause collisions in the 32-bit hash used for the initial comparison.
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        prose(1, 250_000),
        *(doc["text"] for doc in read_rows(small_tables)),
    ]
    texts += [
        f"{prose(2, 25)} {prose(3, 50 - delta)} {prose(2, 25)}" for delta in (0, 1)
    ]
    signals = document_quality(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    ).drop("failed_rules")
    assert {row[0]: row[1:7] for row in to_multiset(signals)} == {
        n: reference_counts(text or "") for n, text in enumerate(texts)
    }


def test_each_rule_flags_violating_text(spark):
    failed_rules_by_text = {
        prose(1): [],
        prose(1, 49): ["too_short"],
        f"{prose(1, 11)} " * 6: ["repetitive"],
        prose(1).replace(" ", " | "): ["symbols"],
        f"{prose(1, 84)}\n" + f"{prose(2, 12)}\n" * 6: ["duplicate_lines"],
        prose(1).upper(): ["shouting"],
        " ".join(prose(1, 900).replace(" ", "").split()): ["word_length"],
    }
    results = assess_quality(create_df(spark, make_documents(failed_rules_by_text)))
    assert to_mapping(results, "doc_id", "failed_rules") == dict(
        enumerate(failed_rules_by_text.values())
    )


def test_rejects_host_with_high_failure_rate_only_given_enough_documents(
    spark, as_if_large
):
    host_stats = {f"good{n}.test": (40, n % 6) for n in range(20)}
    host_stats |= {"spam.test": (90, 80), "new.test": (3, 2), None: (50, 49)}
    pages = [
        (host, page < failures)
        for host, (count, failures) in host_stats.items()
        for page in range(count)
    ]
    rows = [
        {
            "doc_id": n,
            "text": "junk" if fails else prose(n),
            "source": host and [host, f"http://WWW.{host}/a"][n % 2],
        }
        for n, (host, fails) in enumerate(pages)
    ]
    results = to_dicts(assess_quality(create_df(spark, rows)))
    assert {row["domain"] for row in results if row["host_rejected"]} == {"spam.test"}
    assert {row["doc_id"] for row in results if row["kept"]} == {
        n for n, (host, fails) in enumerate(pages) if not fails and host != "spam.test"
    }
    rates = {row["domain"]: row["host_failure_rate"] for row in results}
    assert (
        0 < rates["good0.test"] < rates["new.test"] < 0.5 < rates["spam.test"] < 80 / 90
        and rates[None] is None
    )


def test_fit_prior_recovers_parameters_of_simulated_hosts(spark):
    rng = random.Random(1)
    host_params = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(5000)]
    host_stats = [
        (count, sum(rng.random() < rate for _ in range(count)))
        for count, rate in host_params
    ]
    assert fit_prior(
        spark.createDataFrame(host_stats, "documents long, failures long")
    ) == pytest.approx((0.2, 10), rel=0.1)


def test_quality_filter_agrees_with_sample_labels(spark, medium_tables):
    kept_by_doc = to_mapping(
        document_quality(spark, medium_tables).where("n_words >= 50"), "doc_id", "kept"
    )
    labels = [
        label
        for label in read_rows(medium_tables, "labels")
        if label["doc_id"] in kept_by_doc
    ]
    assert (
        fmean(kept_by_doc[label["doc_id"]] for label in labels if label["quality"])
        >= 0.99
    )
    assert (
        fmean(kept_by_doc[label["doc_id"]] for label in labels if not label["quality"])
        <= 0.05
    )


def test_signals_avoid_python_udfs_and_shuffles_and_split_words_once(
    spark, small_tables
):
    plan = get_executed_plan(
        compute_quality_signals(spark.read.parquet(f"{small_tables}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    # One regex extraction each for words, symbols and uppercase letters.
    assert plan.count("regexp_extract_all") == 3 and plan.count("sort_array") == 2

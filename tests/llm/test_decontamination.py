"""Test that spaced-seed matching finds the same overlaps as a brute-force window comparison."""

import random
from collections import Counter

import pytest

from rowtide.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
    wordless_items,
)
from rowtide.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    make_documents,
    prose,
    read_rows,
)
from tests.support import to_multiset, to_mapping


def items(spark, texts):
    return create_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)] * 2,
        "benchmark",
    )


def reference_overlaps(doc_words, item_words):
    """Return the (start, end) word span of the matching windows for each alignment."""
    width = min(13, len(item_words))
    starts_by_offset = {}
    for doc_start in range(len(doc_words) - width + 1):
        for item_start in range(len(item_words) - width + 1):
            mismatches = sum(
                a != b
                for a, b in zip(
                    doc_words[doc_start : doc_start + width], item_words[item_start:]
                )
            )
            if mismatches <= (3 * width // 13 if len(item_words) >= 8 else 0):
                starts_by_offset.setdefault(doc_start - item_start, []).append(
                    doc_start
                )
    return [(min(starts), max(starts) + width) for starts in starts_by_offset.values()]


def test_overlaps_match_brute_force(spark, as_if_large):
    rng = random.Random(7)
    benchmark = [prose(size, size).split() for size in (7, 8, 9, 12, 13, 14, 30)] + [
        ["again"] * 15
    ]
    texts = []
    for i in range(250):
        passage = rng.choice(benchmark)[rng.choice([0, 0, 0, 1, 4]) :]
        edited = [word if rng.random() > i % 5 / 10 else "other" for word in passage]
        texts.append(
            [*prose(-i, i % 4).split(), *edited, *prose(100 + i, i % 3).split()]
        )
    expected = Counter(
        (doc_id, item_id, *span)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(benchmark)
        for span in reference_overlaps(words, item)
    )
    overlaps = find_overlaps(
        create_df(spark, make_documents(map(" ".join, texts))),
        items(spark, map(" ".join, benchmark)),
    )
    assert (
        to_multiset(
            overlaps.select("document.doc_id", "item_id", "first_word", "end_word")
        )
        == expected
    )
    assert 60 < len({doc_id for doc_id, *_ in expected}) < 200


def test_matching_ignores_case_punctuation_and_position_but_respects_document_boundaries(
    spark,
):
    words = prose(1, 16).split()
    texts = [
        " ".join(words[:8]),
        " ".join(words[8:]),
        "“" + "”,\n— ".join(words).upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts.append(f"{prose(2, 100_000)} {' '.join(words)}")
    flags = flag_contamination(
        create_df(spark, make_documents(texts)),
        items(spark, [*EDGE_CASE_TEXTS, " ".join(words)]),
    )
    overlaps_by_doc = {
        doc_id: overlaps
        for doc_id, overlaps in to_mapping(flags, "doc_id", "overlaps").items()
        if overlaps
    }
    word_counts = {5: 1, 6: 2, 7: 3, 8: 2, 11: 4, 12: 3, 13: 4, 14: 1, 15: 4}
    edge_case_overlaps = {
        item_id + 3: [{"first_word": 0, "end_word": count, "item_id": item_id}]
        for item_id, count in word_counts.items()
    }
    # "a b c" also contains the item "a b", and the last edge-case text contains the item "x".
    edge_case_overlaps[10] = edge_case_overlaps[9] + edge_case_overlaps[10]
    edge_case_overlaps[18].append({"first_word": 3, "end_word": 4, "item_id": 5})
    assert overlaps_by_doc == edge_case_overlaps | {
        doc_id: [
            {
                "first_word": start,
                "end_word": start + 16,
                "item_id": len(EDGE_CASE_TEXTS),
            }
        ]
        for doc_id, start in ((2, 0), (len(texts) - 1, 100_000))
    }


def test_shared_instructions_match_all_items_and_short_phrase_matches_none(
    spark, as_if_large
):
    instructions = prose("instructions", 25)
    benchmark = items(
        spark, [f"{instructions} {prose(seed, 15)}" for seed in range(40)]
    )
    phrase = " ".join(instructions.split()[:9])
    docs = create_df(
        spark,
        make_documents(
            [
                f"{prose('before')} {instructions}",
                f"{phrase} {prose('after')}",
                prose(7, 15),
            ]
        ),
    )
    flags = flag_contamination(docs, benchmark)
    assert to_mapping(flags, "doc_id", "item_ids") == {
        0: list(range(40)),
        1: [],
        2: [7],
    }
    assert to_multiset(drop_contaminated(docs, benchmark), "doc_id") == {(1,): 1}


def test_detects_short_and_cjk_items(spark):
    # The questions are synthetic test data.
    chinese = "小明有三个苹果，他又买了五个，请问他现在一共有多少个苹果"
    benchmark = items(spark, ["Who painted the blue barn?", chinese, "青い納屋は誰の"])
    texts = [
        "WHO painted the blue barn",
        f"{prose(1)} who painted the blue barn? {prose(2)}",
    ]
    texts += [
        "Who painted the red barn?",
        f"题目是{chinese.replace('五', '六')}呢",
        "あの青い納屋は誰のですか",
        "青い納屋",
    ]
    docs = create_df(spark, make_documents(texts))
    expected = {0: [0], 1: [0], 2: [], 3: [1], 4: [2], 5: []}
    assert (
        to_mapping(flag_contamination(docs, benchmark), "doc_id", "item_ids")
        == expected
    )
    assert to_multiset(drop_contaminated(docs, benchmark), "doc_id") == {
        (2,): 1,
        (5,): 1,
    }


def test_items_without_words_are_reported(spark, caplog):
    benchmark = items(spark, [None, "?!", "word"])
    assert set(to_multiset(wordless_items(benchmark), "item_id")) == {(0,), (1,)}
    drop_contaminated(create_df(spark, []), benchmark)
    assert "4 benchmark rows have no words" in caplog.text


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("11111",))


def test_flags_contaminated_sample_documents_with_few_false_positives(
    spark, medium_tables
):
    benchmark = [
        " ".join(item["text"].lower().split())
        for item in read_rows(medium_tables, "benchmark")
    ]
    texts = {
        doc["doc_id"]: " ".join(doc["text"].lower().split())
        for doc in read_rows(medium_tables)
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark)
    }
    flags = to_mapping(benchmark_leaks(spark, medium_tables), "doc_id", "contaminated")
    assert (
        exact_match_ids
        and set(flags) == set(texts)
        and all(flags[doc_id] for doc_id in exact_match_ids)
    )
    assert sum(flags.values()) <= 1.2 * len(exact_match_ids)

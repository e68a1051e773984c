"""Test that token counts summed over pre-tokens match the counts from tokenizing whole texts."""

import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowtide.llm.pretokens import read_vocabulary
from rowtide.llm.queries import TOKENIZER, document_token_counts
from rowtide.llm.token_counts import count_tokens
from rowtide.session import settings as session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    make_documents,
    prose,
    read_rows,
)
from tests.support import to_multiset, get_executed_plan

FRAGMENTS = [text for text in EDGE_CASE_TEXTS if text]
FRAGMENTS += ["the", "ing", "'s", ");", "\r", "\t", " " * 17, "<|endoftext|>", "हिन्दी"]


@cache
def whole_text_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
        return lambda text: len(encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def pretoken_counter(name):
    vocabulary = read_vocabulary(name)
    count = vocabulary.load()
    return lambda text: sum(count(vocabulary.split([text])[0].as_py()))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map("".join)
)
def test_tokens_do_not_cross_pretoken_boundaries(name, text):
    assert pretoken_counter(name)(text) == whole_text_counter(name)(text)


@pytest.mark.parametrize(
    ("name", "broadcast"),
    [(TOKENIZER, 0), (TOKENIZER, 50), ("byte_bpe_50k.json", 250_000)],
)
def test_counts_are_independent_of_broadcast_size(spark, name, broadcast):
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            prose(1, 20_000, "abc"),
            "ab" * 20_000,
            *[f"the {'long' * 20} of the"] * 30,
        ]
    )
    rows += [
        rows[-1],
        rows[0],
        {"doc_id": 5, "text": "y"},
        {"text": "no id"},
        {"text": "none either"},
    ]
    texts = [(row.get("doc_id"), row["text"] or "") for row in rows]
    expected = Counter(
        (doc_id, len(text.encode()), whole_text_counter(name)(text))
        for doc_id, text in texts
    )
    assert (
        to_multiset(
            count_tokens(create_df(spark, rows), read_vocabulary(name), broadcast)
        )
        == expected
    )


def test_common_pretokens_skip_shuffle_and_rare_pretokens_are_sorted(spark, event_log):
    docs = create_df(
        spark,
        make_documents(
            f"{prose(0, 200)} {prose(seed, 1)} {prose(seed, 1)}"
            for seed in range(1, 400)
        ),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts = count_tokens(docs, read_vocabulary(TOKENIZER), broadcast_pretokens=300)
        tasks = event_log.tasks_of(counts.collect)
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for _, metrics in tasks
        )
        < 400 * 6
    )
    assert "Sort [pretoken" in get_executed_plan(counts)


def test_sample_document_counts_match_tokenizer(spark, small_tables):
    counts = [
        (doc, whole_text_counter(TOKENIZER)(doc["text"]))
        for doc in read_rows(small_tables)
    ]
    expected = Counter(
        (doc["doc_id"], len(doc["text"].encode()), count, count > 4096)
        for doc, count in counts
    )
    assert to_multiset(document_token_counts(spark, small_tables)) == expected


def test_rejects_tokenizer_with_non_additive_counts(tmp_path):
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    )
    definition["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (tmp_path / "prefixing.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="add up"):
        read_vocabulary("prefixing.json", str(tmp_path))

"""Evaluate the language classifier on held-out texts."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from rowtide.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from rowtide.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    make_documents,
    prose,
    read_rows,
    write_tables,
)
from tests.support import to_multiset, to_dicts, to_mapping


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark, medium_tables):
    return train_language_model(
        create_df(
            spark, [doc for doc in read_rows(medium_tables) if not is_held_out(doc)]
        )
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    docs = read_rows(small_tables)
    predictions = document_languages(spark, small_tables).toArrow()
    assert to_mapping(predictions, "doc_id", "held_out") == {
        doc["doc_id"]: is_held_out(doc) for doc in docs
    }
    predicted_langs = to_mapping(predictions, "doc_id", "lang_pred")
    assert (
        fmean(
            predicted_langs[doc["doc_id"]] == doc["lang"]
            for doc in docs
            if is_held_out(doc)
        )
        >= 0.98
    )

    mislabelled = [
        {**doc, "lang": "xx" if is_held_out(doc) else doc["lang"], "source": None}
        for doc in docs[::-1]
    ]
    assert to_mapping(
        document_languages(spark, write_tables(tmp_path, documents=mislabelled)),
        "doc_id",
        "score",
    ) == (pytest.approx(to_mapping(predictions, "doc_id", "score")))


def test_short_text_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    spark, medium_tables, model
):
    rng = random.Random(1)
    held_out = [doc for doc in read_rows(medium_tables) if is_held_out(doc)] * 8
    snippets = [
        " ".join(rng.choices(doc["text"].split(), k=rng.choice([1, 1, 2, 5])))
        for doc in held_out
    ]
    rows = to_dicts(
        identify_languages(create_df(spark, make_documents(snippets)), model)
    )

    def accuracy(predictions):
        return fmean(
            row["lang_pred"] == held_out[row["doc_id"]]["lang"] for row in predictions
        )

    assert accuracy(rows) > 0.9
    assert fmean(row["score"] for row in rows) == pytest.approx(
        accuracy(rows), abs=0.03
    )
    assert accuracy(row for row in rows if row["accepted"]) > 0.97
    assert accuracy(row for row in rows if not row["accepted"]) < 0.8


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, medium_tables, model
):
    docs = read_rows(medium_tables)
    english, german = (
        " ".join(doc["text"] for doc in docs if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    texts = [
        english[:30_000] + german,
        prose(1, 300, "абвгдежзиклмнопрст"),
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        to_dicts(identify_languages(create_df(spark, make_documents(texts)), model)),
        key=lambda row: row["doc_id"],
    )
    assert (rows[0]["lang_pred"], rows[0]["accepted"], rows[1]["accepted"]) == (
        "de",
        True,
        False,
    )
    for text, row in zip(texts, rows, strict=True):
        assert row["lang_pred"] in (
            model.languages if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row["score"] <= 1


def test_small_training_sample_includes_rare_language(spark):
    rows = make_documents(
        (prose(seed, 9, "abcdef") for seed in range(2000)), lang="common"
    )
    rows += make_documents(
        (prose(seed, 9, "uvwxyz") for seed in range(3)), lang="rare"
    ) + make_documents(["12"], lang="digits")
    assert train_language_model(
        create_df(spark, rows), TrainingConfig(max_examples=20)
    ).languages == ["common", "rare"]


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = create_df(spark, make_documents(["some words"]))
    empty_model = train_language_model(docs)
    assert not np.any(empty_model.embeddings) and list(
        to_multiset(identify_languages(docs, empty_model))
    ) == [(0, "und", 0.0, False)]

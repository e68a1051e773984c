"""Test that each pipeline stage removes only the content it targets. The low-quality text and credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, write_tables
from tests.support import to_multiset, to_dicts, to_mapping

PASSAGE = prose("item", 30)
CLEAN_TEXTS = {doc_id: prose(doc_id, 300) for doc_id in range(30)}
DEFECTIVE_TEXTS = {
    30: prose(30).replace(" ", " ### "),
    31: CLEAN_TEXTS[1],
    32: f"{CLEAN_TEXTS[2].title()} end",
    33: f"{prose(33)} {PASSAGE} {prose(-34, 9)}",
    34: f"{prose(34)} token = 'made-up-4-tests'",
}


def test_each_stage_removes_its_target_defects_and_keeps_clean_documents(
    spark, tmp_path, as_if_large
):
    rows = [
        {"doc_id": n, "text": text, "source": "rare" if n < 5 else "hot"}
        for n, text in (CLEAN_TEXTS | DEFECTIVE_TEXTS).items()
    ]
    tables = write_tables(
        tmp_path / "tables", documents=rows, benchmark=[{"item_id": 0, "text": PASSAGE}]
    )
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    schema, expected_texts = docs.schema, CLEAN_TEXTS | DEFECTIVE_TEXTS
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30}, {31, 32}, {33}, set()]
    ):
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        expected_texts = {
            n: text for n, text in expected_texts.items() if n not in dropped_ids
        }
        if name == "secret_scan":
            expected_texts[34] = expected_texts[34].replace(
                "made-up-4-tests", "[REDACTED]"
            )
        assert (
            docs.schema == schema
            and to_mapping(docs, "doc_id", "text") == expected_texts
        )

    mixture = to_dicts(corpus_pipeline.source_mixing(spark, docs, tables))
    source_counts = Counter(row["source"] for row in mixture)
    assert (
        all(row["text"] == expected_texts[row["doc_id"]] for row in mixture)
        and source_counts["rare"] > 10
        and source_counts["hot"] < 26
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_returns_subset_of_input(
    spark, tmp_path, name, stage
):
    rows = [
        *make_documents([*EDGE_CASE_TEXTS, prose(1, 30_000)]) * 2,
        {},
        {"text": prose(2)},
    ]
    tables = write_tables(tmp_path, documents=rows)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    output_rows, input_rows = (
        to_multiset(df, "doc_id", "text", "row", "with.dot")
        for df in (stage(spark, docs, tables), docs)
    )
    assert (None, prose(2), "row", "with.dot") in output_rows and set(
        output_rows
    ) <= set(input_rows)
    assert output_rows == input_rows or name not in ("decontamination", "secret_scan")


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_keeps_most_sample_documents_without_duplicates(spark, small_tables):
    first_epoch_texts = to_multiset(
        corpus_pipeline.run(spark, small_tables).filter("epoch = 0"), "text"
    )
    assert len(first_epoch_texts) == first_epoch_texts.total() > 100

"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.corpus import read_table
from rowtide.llm.cross_entropy import cross_entropy_difference
from rowtide.llm.decontamination import flag_contamination
from rowtide.llm.language_id import identify_languages, train_language_model
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.mixing import plan_mixture
from rowtide.llm.pretokens import read_vocabulary
from rowtide.llm.quality import assess_quality
from rowtide.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from rowtide.llm.simhash import group_near_duplicates
from rowtide.llm.token_counts import count_tokens
from rowtide.llm.warc import read_archives, write_archives
from rowtide.scratch import resolve_work_dir

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# DuckDB query that produces the same result as archived_pages.
ARCHIVED_PAGES_SQL = (
    resources.files(__package__).joinpath("archived_pages.sql").read_text()
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return record metadata. Raise ``OSError`` if a file is corrupt."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), resolve_work_dir(spark), datetime.now(UTC)
    )
    records, gaps = read_archives(files)
    if gap := gaps.first():
        raise OSError(
            f"{gap.path} is damaged from byte {gap.start} to {gap.end}: {gap.reason}"
        )
    digest = F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and its most restrictive license."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, contrasting those labelled good and non-toxic with the rest."""
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target_labels
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by verdict.

    Spans from ``BASE_DETECTORS`` cover the full match, so an assignment's span includes both the name and the value.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        start = F.when(
            secret["kind"].isin(*base_kinds), secret["match_start"]
        ).otherwise(secret["start"])
        rank = F.array_position(
            F.lit([detector.kind for detector in DETECTORS]), secret["kind"]
        )
        return F.struct(
            start.alias("start"),
            rank,
            secret["end"].alias("end"),
            secret["kind"].alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.sort_array(F.transform(secrets, to_span))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        *(
            F.size(filter_by("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_by("verdict", name)).cast("bigint").alias(f"n_{name}")
            for name in ("live", "weak", "example")
        ),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document sampling plan for a temperature-weighted mixture the same size as the corpus."""
    return plan_mixture(read_table(spark, data_dir, "documents")).drop("text_hash")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_vocabulary(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% split marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its host's failure rate, and whether it passes the quality filter."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_cols = [
        "base_failed",
        "kept",
        "failed_rules",
        "domain",
        "host_failure_rate",
        "host_rejected",
    ]
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *signal_cols, *verdict_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate the matching passages."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )

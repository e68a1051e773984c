"""Pipeline that turns raw documents into a training mixture. Each stage consumes the previous stage's full output.

A stage takes the SparkSession, the current documents and the input table directory. Every stage but the last
preserves the input schema, whatever its columns; an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.corpus import read_table
from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.mixing import mix_sources
from rowtide.llm.quality import drop_low_quality
from rowtide.llm.secret_scan import redact_secrets
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.scratch import write_new_table, resolve_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected host."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied example values. No documents are dropped."""
    return redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a mixture of the same size with more balanced sources, one row per sampled occurrence."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = resolve_work_dir(spark)
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs

"""Forecasting, prediction and clustering models trained on the change feed."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.models import anomalies, deletion, faults, volume
from rowtide.operators.apply import DumpPosition
from rowtide.operators.decode import (
    decode_changes_of_type,
    classify_messages,
    deduplicate_messages,
    select_rejected_rows,
    decode_valid_changes,
)
from rowtide.plans.defaults import DUMP_POINT
from rowtide.schema import RECORD_COLUMNS
from rowtide.scratch import materialize, resolve_work_dir
from rowtide.sources.replica import Replica
from rowtide.sources.results import save_result
from rowtide.sources.tables import TableReader


def forecast_change_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast the topic's last week of hourly volume from the preceding weeks, to size the replication job."""
    messages = TableReader(spark, data_dir).read("change_topic")
    return volume.forecast_last_week(
        messages, f"{resolve_work_dir(spark, work_dir)}/volume_model"
    )


def predict_contract_deletion(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dump_position: DumpPosition = DUMP_POINT,
) -> DataFrame:
    """Train a deletion model on the dump's contracts, labelled by the topic's deletes, and score a 20% holdout set."""
    tables = TableReader(spark, data_dir)
    deletes = decode_changes_of_type(tables.read("change_topic"), "delete", payload=())
    labelled_df = deletion.label_deletions(
        tables.read("source_contracts"), deletes, dump_position.log_sequence
    )
    return deletion.train_and_evaluate(
        labelled_df, f"{resolve_work_dir(spark, work_dir)}/deletion"
    )


def cluster_rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster invalid messages by fault, save the assignments, and return each cluster's size and an example."""
    rejected_df = select_rejected_rows(
        classify_messages(TableReader(spark, data_dir).messages(), payload=())
    )
    assignments = faults.assign_faults(deduplicate_messages(rejected_df))
    return faults.summarize_faults(
        save_result(
            assignments, f"{resolve_work_dir(spark, work_dir)}/messages_by_fault"
        )
    )


def flag_unusual_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a transaction size model on the archive and score each transaction on the topic.

    Normal transactions are applied to a replica. Changes from anomalous ones are saved separately for manual review.
    """
    tables = TableReader(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    model = save_result(
        anomalies.fit_size_model(tables.read("change_records")),
        f"{base_dir}/size_model",
    )
    changes = materialize(
        decode_valid_changes(tables.messages()).select(*RECORD_COLUMNS)
    )
    verdicts = save_result(
        anomalies.flag_transactions(changes, model), f"{base_dir}/verdicts"
    )
    normal_df, anomalous_df = anomalies.split_by_verdict(changes, verdicts)
    save_result(anomalous_df, f"{base_dir}/held_changes")
    Replica(spark, f"{base_dir}/replica").apply(normal_df)
    return verdicts

"""The ``rowtide`` command-line interface. Pass ``@FILE`` to read arguments from a file, one per line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from rowtide.jobs.replication import ERROR_MODES, Replicator, replicate_files
from rowtide.jobs.verification import (
    PollingPolicy,
    send_and_verify,
    verify_running_replication,
)
from rowtide.operators.apply import DumpPosition
from rowtide.plans.catalog import discover_queries
from rowtide.schema import CONTRACT_COLUMNS, build_ddl
from rowtide.session import build_session
from rowtide.sources.catalog_table import CatalogReplica
from rowtide.sources.database import DatabaseReplica
from rowtide.sources.feed import FEED_FORMATS, Feed
from rowtide.sources.outputs import AuditTable, Quarantine, ResultTable
from rowtide.sources.replica import ReadableTarget, Replica
from rowtide.sources.tables import TABLE_SCHEMAS
from rowtide.streaming.replication import start_replication
from rowtide.streaming.runtime import run_with_restarts
from rowtide.streaming.transactions import TransactionBuffer


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "on_error", None) == "quarantine" and not args.quarantine:
        parser.error("--on-error quarantine needs --quarantine")
    if getattr(args, "whole_transactions", None) and not args.commit_markers:
        parser.error("--whole-transactions needs --commit-markers")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    return args.run(args) or 0


def _run_replicate(args: argparse.Namespace) -> None:
    """Keep a replica current from a stream of change messages."""
    spark = build_session()
    source = _build_feed(args).stream(spark)
    target = _build_replica(spark, args)
    outputs = {
        "quarantine": _build_quarantine(spark, args),
        "audit": AuditTable(spark, args.audit) if args.audit else None,
        "results": ResultTable(spark, args.results) if args.results else None,
    }
    if args.whole_transactions:
        txn_buffer = TransactionBuffer(spark, args.whole_transactions)
        replicator = Replicator(target, args.on_error, **outputs)
        commit_markers = spark.readStream.schema(
            TABLE_SCHEMAS["commit_markers"]
        ).parquet(args.commit_markers)
        start_query = partial(
            txn_buffer.follow, source, commit_markers, replicator, args.checkpoint
        )
    else:
        start_query = partial(
            start_replication, source, target, args.checkpoint, args.on_error, **outputs
        )
    run_with_restarts(lambda: start_query(interval=args.interval), args.retries)


def _run_replicate_files(args: argparse.Namespace) -> None:
    """Merge a folder of JSON lines into a replica, as one batch."""
    replicate_files(
        build_session(), args.folder, args.target, args.on_error, args.quarantine
    )


def _run_send_and_verify(args: argparse.Namespace) -> int:
    """Publish a table as inserts, have them replicated, and fail unless every id arrived."""
    spark = build_session()
    contracts = spark.read.schema(build_ddl(*CONTRACT_COLUMNS)).parquet(args.table)
    dump_position = DumpPosition(args.log_sequence, args.epoch_seconds)
    destinations = _build_feed(args), _build_replica(spark, args), args.report
    polling = None if args.watch is None else PollingPolicy(args.watch)
    return int(
        send_and_verify(
            contracts,
            dump_position,
            *destinations,
            args.on_error,
            _build_quarantine(spark, args),
            polling,
        ).failed
    )


def _run_verify_running(args: argparse.Namespace) -> int:
    """Send a running replication a malformed message and inserts, and fail unless every id reaches its replica."""
    spark = build_session()
    sent_contracts = spark.read.schema(TABLE_SCHEMAS["sent_contracts"]).parquet(
        args.sends
    )
    result = verify_running_replication(
        sent_contracts,
        _build_feed(args),
        _build_replica(spark, args),
        args.report,
        PollingPolicy(args.watch),
    )
    return int(result.failed)


def _run_compact(args: argparse.Namespace) -> None:
    """Add a snapshot to a Parquet replica, so that readers need not resolve every batch."""
    Replica(build_session(), args.target).compact()


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables."""
    query = discover_queries()[args.name]
    options = (
        {"work_dir": args.work_dir}
        if "work_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(), args.tables, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_feed(args: argparse.Namespace) -> Feed:
    return Feed(args.feed_format, args.feed, dict(args.feed_option))


def _build_quarantine(
    spark: SparkSession, args: argparse.Namespace
) -> Quarantine | None:
    return Quarantine(spark, args.quarantine) if args.quarantine else None


def _build_replica(spark: SparkSession, args: argparse.Namespace) -> ReadableTarget:
    if args.target.startswith("jdbc:"):
        return DatabaseReplica(
            spark,
            args.target,
            args.database_table,
            dict(args.database_property),
            args.text_type,
        )
    if args.target.startswith("table:"):
        return CatalogReplica(spark, args.target.removeprefix("table:"))
    return Replica(spark, args.target)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _add_feed_and_target_args(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--feed", required=True, help="a topic name, or a folder")
    parser.add_argument("--feed-format", choices=FEED_FORMATS, default="text")
    parser.add_argument(
        "--feed-option",
        help="an option of Spark's reader or writer",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--target",
        required=True,
        help="the replica: a folder, a JDBC address, or table:NAME",
    )
    parser.add_argument("--database-table", default="contracts")
    parser.add_argument(
        "--database-property",
        help="a property of the JDBC connection",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--text-type", default="CLOB", help="the database's type for text of any length"
    )


def _add_error_mode_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--on-error",
        choices=ERROR_MODES,
        default="fail",
        help="what an invalid message does",
    )
    parser.add_argument("--quarantine", help="the folder for invalid messages")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("replicate", _run_replicate)
    _add_feed_and_target_args(command)
    _add_error_mode_args(command)
    command.add_argument(
        "--checkpoint", required=True, help="the folder that records progress"
    )
    command.add_argument("--audit", help="a folder for the outcome of every message")
    command.add_argument("--results", help="a folder for every processed record")
    command.add_argument(
        "--whole-transactions",
        help="a folder in which to hold back incomplete transactions",
    )
    command.add_argument(
        "--commit-markers",
        help="the folder of Parquet files in which the source's markers land",
    )
    command.add_argument(
        "--interval", help="run for ever, with a batch every '30 seconds' or the like"
    )
    command.add_argument(
        "--retries",
        type=int,
        default=0,
        help="restarts in a row before giving up; -1 never does",
    )

    command = add_command("replicate-files", _run_replicate_files)
    command.add_argument("folder")
    command.add_argument("--target", required=True, help="the replica's folder")
    _add_error_mode_args(command)

    command = add_command("send-and-verify", _run_send_and_verify)
    command.add_argument("table", help="a Parquet dump of the contract table")
    _add_feed_and_target_args(command)
    command.add_argument(
        "--log-sequence",
        type=int,
        required=True,
        help="where in the log the dump was taken",
    )
    command.add_argument(
        "--epoch-seconds", type=int, required=True, help="when the dump was taken"
    )
    command.add_argument(
        "--report", required=True, help="a folder for the verdicts and their summary"
    )
    command.add_argument(
        "--watch",
        type=int,
        help="leave the feed to a running replication, and recheck so often",
    )
    _add_error_mode_args(command)

    command = add_command("verify-running", _run_verify_running)
    command.add_argument(
        "sends",
        help="a Parquet table with a send_id, run_id and contract_id per insert",
    )
    _add_feed_and_target_args(command)
    command.add_argument(
        "--report", required=True, help="a folder for the verdicts and their summary"
    )
    command.add_argument(
        "--watch",
        type=int,
        default=PollingPolicy().rechecks,
        help="rechecks, a second apart, of missing ids",
    )

    add_command("compact", _run_compact).add_argument(
        "target", help="the replica's folder"
    )

    command = add_command("query", _run_query)
    command.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    command.add_argument("--tables", required=True, help="the folder of input tables")
    command.add_argument("--work-dir", help="a folder for what the query stores")
    command.add_argument(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )

    add_command("list", _list_queries)
    return parser

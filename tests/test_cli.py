"""End-to-end CLI tests, from arguments to stored results. The malformed input is synthetic."""

import pytest

from rowtide import cli
from rowtide.plans.catalog import discover_queries
from rowtide.sources.outputs import AuditTable
from rowtide.sources.replica import Replica
from tests.support import (
    StreamInputDir,
    as_json,
    create_df,
    marker,
    record,
    tags_by_id,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "changes.txt").write_text(
        as_json(record("insert", "A", tags="x")) + "\nprose\n"
    )
    return tmp_path / "feed"


def run(command_line):
    return cli.main(command_line.split())


def test_replicate_to_directory(spark, tmp_path, feed):
    output_args = f"--target {tmp_path}/replica --quarantine {tmp_path}/rejected --audit {tmp_path}/audit"
    source_args = f"--feed {feed} --feed-option maxFilesPerTrigger=1"
    assert (
        run(
            f"replicate {source_args} {output_args} --checkpoint {tmp_path}/checkpoint --on-error quarantine"
        )
        == 0
    )
    assert tags_by_id(Replica(spark, f"{tmp_path}/replica").current()) == {"A": "x"}
    assert AuditTable(spark, f"{tmp_path}/audit").read().count() == 2


def test_replicate_applies_only_complete_transactions(spark, tmp_path, feed):
    (feed / "changes.txt").write_text(
        "\n".join(as_json(record("insert", key, n)) for n, key in enumerate("AB"))
    )
    markers = StreamInputDir(spark, tmp_path / "markers", "commit_markers").put(
        [marker(0, 1), marker(1, 2)]
    )
    transaction_args = (
        f"--whole-transactions {tmp_path}/gate --commit-markers {markers.folder}"
    )
    run(
        f"replicate --feed {feed} --target {tmp_path}/replica --checkpoint {tmp_path}/checkpoint {transaction_args}"
    )
    assert set(tags_by_id(Replica(spark, f"{tmp_path}/replica").current())) == {"A"}


def test_verify_running_exit_code_reports_missing_id(tmp_path, feed):
    data_dir = write_tables(
        tmp_path / "tables",
        sent_contracts=[{"send_id": 1, "run_id": 1, "contract_id": "A"}],
    )
    path_args = f"--feed {feed} --target {tmp_path}/replica --report {tmp_path}/report"
    assert (
        run(f"verify-running {data_dir}/sent_contracts.parquet {path_args} --watch 0")
        == 1
    )


def test_replicate_files_and_compact(spark, tmp_path, feed):
    quarantine_args = f"--on-error quarantine --quarantine {tmp_path}/rejected"
    for _ in range(3):
        run(f"replicate-files {feed} --target {tmp_path}/replica {quarantine_args}")
    run(f"compact {tmp_path}/replica")
    replica = Replica(spark, f"{tmp_path}/replica")
    assert tags_by_id(replica.current()) == {"A": "x"} and replica.rows().count() == 2


@pytest.mark.parametrize(("log_sequence", "status"), [(9, 0), (1, 1)])
def test_send_and_verify_exit_code_reports_missing_id(
    spark, tmp_path, log_sequence, status
):
    data_dir = write_tables(
        tmp_path / "tables", source_contracts=[{"contract_id": "A"}]
    )
    Replica(spark, f"{tmp_path}/replica").apply(
        create_df(spark, "change_records", [record("delete", "A", 5)])
    )
    path_args = (
        f"--feed {tmp_path}/feed --target {tmp_path}/replica --report {tmp_path}/report"
    )
    dump_args = f"{data_dir}/source_contracts.parquet --log-sequence {log_sequence} --epoch-seconds 0"
    assert run(f"send-and-verify {dump_args} {path_args}") == status


def test_query_writes_its_result(spark, small_tables, tmp_path):
    run(f"query hot_contracts --tables {small_tables} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 100


def test_list_describes_every_query(capsys):
    run("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_quarantine_mode_requires_quarantine_path(feed, tmp_path):
    with pytest.raises(SystemExit):
        run(f"replicate-files {feed} --target {tmp_path}/replica --on-error quarantine")

import json
import re
from pathlib import Path

import pytest

from starmart import Environment
from starmart.cli import main
from starmart.jobs import discover_jobs
from starmart.sources.schemas import LINEITEM
from tests.sources import SAMPLE_TABLES, write_file


@pytest.fixture
def run(spark, shop_location, tmp_path):
    def run_cli(*args, sources=shop_location):
        return main([*args, "--root", str(tmp_path / "store"), "--sources", sources])

    return run_cli


def test_jobs_command_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert re.findall(r"^- \[`(\w+)`\]", job_docs, re.MULTILINE) == list(
        discover_jobs()
    )


def test_builds_and_saves_report_end_to_end(run, spark, tmp_path, capsys):
    assert run("build", "--target", "prod", "--run-time", "2025-05-01") == 0
    assert run("test", "--target", "prod") == 0
    assert run("refresh", "dim_customers", "--target", "ci.pr7", "--base", "prod") == 0
    assert run("job", "sales_rollup", "--target", "prod", "--save-as", "subtotals") == 0
    assert (
        run(
            "job",
            "backfill_line_fact",
            "--target",
            "prod",
            "--option",
            "max_discount=0.05",
        )
        == 0
    )
    assert run("job", "dim_parts", "--target", "prod") == 0
    assert spark.table("ci_pr7.mart_sales_by_nation_quarter").count() == 3
    assert spark.table("prod_marts.subtotals").count() > 0
    capsys.readouterr()
    assert (
        main(["maintain", "--root", str(tmp_path / "store"), "--target", "prod"]) == 0
    )
    assert capsys.readouterr().out == ""


def test_unchecked_builds_publish_invalid_data(run, odd_location, capsys):
    assert run("run", "--target", "trial.all", sources=odd_location) == 0
    assert (
        run("resume", "nightly", "--target", "trial.resumable", sources=odd_location)
        == 0
    )
    assert capsys.readouterr().out.count("mart_part_supply_by_nation") == 2


def test_exit_code_reflects_failures(run, odd_location):
    assert run("build", sources=odd_location) == 1
    assert run("branch", "ops-1", sources=odd_location) == 1
    assert (
        run("branch", "ops-1", "--task", "stg_tpch_orders.test", sources=odd_location)
        == 1
    )
    assert (
        run("branch", "ops-1", "--task", "stg_tpch_orders.run", sources=odd_location)
        == 0
    )


@pytest.mark.parametrize("job", ["quality_report", "dim_suppliers", "check_unique"])
def test_job_with_failed_checks_exits_with_1(run, odd_location, job):
    assert run("job", job, sources=odd_location) == 1


def test_unbuilt_target_fails_test_command(run):
    assert run("job", "quality_report", "--target", "unbuilt") == 0
    assert run("test", "--target", "unbuilt") == 1


def test_manifest_points_to_current_export_and_maintain_lists_stale_exports(
    run, tmp_path, capsys
):
    for _ in range(2):
        assert run("job", "export_orders_csv") == 0
    export_dir = tmp_path / "store" / "dev" / "marts" / "orders_csv"
    manifest = json.loads(max((export_dir / "_exports").glob("*.json")).read_text())
    csv_contents = [(export_dir / name).read_text() for name in manifest["files"]]
    assert sum(len(text.splitlines()) - 1 for text in csv_contents) == len(
        SAMPLE_TABLES["orders"]
    )
    capsys.readouterr()
    assert main(["maintain", "--root", str(tmp_path / "store")]) == 0
    assert re.fullmatch(r"\S+/orders_csv/export1-\w+\n", capsys.readouterr().out)


def test_unknown_option_error_includes_option_name(run):
    with pytest.raises(SystemExit, match="no parameter 'typo'"):
        run("job", "dim_parts", "--option", "typo=1")


def test_stream_resumes_from_checkpoint(run, spark, tmp_path):
    for file_stem in ("first", "second"):
        write_file(
            tmp_path / "inbox" / f"{file_stem}.parquet",
            LINEITEM,
            SAMPLE_TABLES["lineitem"],
        )
        assert run("stream", "line_fact", str(tmp_path / "inbox")) == 0
    namespace = Environment(spark, str(tmp_path / "store"), "dev").namespace("marts")
    assert namespace.read("live_order_line_items").count() == 2 * len(
        SAMPLE_TABLES["lineitem"]
    )


def test_max_batch_bytes_splits_backlog_into_micro_batches(run, spark, tmp_path):
    for file_index in range(3):
        write_file(
            tmp_path / "inbox" / f"{file_index}.parquet",
            LINEITEM,
            SAMPLE_TABLES["lineitem"],
        )
    assert (
        run("stream", "line_fact", str(tmp_path / "inbox"), "--max-batch-bytes", "1")
        == 0
    )
    namespace = Environment(spark, str(tmp_path / "store"), "dev").namespace("marts")
    table = namespace.table("live_order_line_items")
    assert (table.version().number, table.read().count()) == (
        3,
        3 * len(SAMPLE_TABLES["lineitem"]),
    )

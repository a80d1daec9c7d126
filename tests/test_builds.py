import logging
from decimal import Decimal
from pathlib import Path

import pytest

from starmart import StarSchema
from starmart.functions.dates import midnight_utc
from starmart.models.definitions import TABLES
from starmart.models.revenue import RevenueRule
from starmart.plans import single, tasks
from starmart.plans.build import Build
from starmart.plans.resume import attempt_build, get_build_progress
from starmart.quality.findings import find_orphans_by_foreign_key
from starmart.reports.sales import sales_rollup
from tests.comparison import as_tuples, assert_meets_specification, assert_same_rows
from tests.sources import SAMPLE_TABLES, write_sources

REPORT_TABLE = "mart_sales_by_nation_quarter"
CAPPED_REVENUE_RULE = RevenueRule(Decimal("0.08"))


def files(namespace):
    folder = Path(namespace.folder.path.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def get_models_with_status(result, status):
    return [
        name for name, outcome in result.outcomes.items() if outcome.status == status
    ]


def list_published_tables(spark, namespace):
    return {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {namespace.schema}").collect()
    }


class FailingOrdersBuild(StarSchema):
    def compute(self, name):
        df = super().compute(name)
        return df.where("raise_error('stopped')") if name == "fct_orders" else df


def test_resumed_build_only_builds_missing_tables(spark, shop_location, namespace):
    first_run_time = midnight_utc(2025, 3, 1)
    retry_run_time = midnight_utc(2025, 3, 2)
    with pytest.raises(Exception, match="stopped"):
        attempt_build(
            FailingOrdersBuild(spark, shop_location, first_run_time), namespace, "march"
        )
    assert not namespace.table("fct_orders").exists()
    # Simulate the partial write left behind by a killed job.
    table_dir = Path(namespace.table("fct_orders").folder.path.removeprefix("file:"))
    partial_write_dir = table_dir / "load-killed" / "write_id=v1-killed"
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text("half")

    retry_star = StarSchema(spark, shop_location, retry_run_time)
    assert attempt_build(retry_star, namespace, "march") == ["fct_orders", REPORT_TABLE]
    versions = [namespace.table(name).version() for name in TABLES]
    assert {(v.number, v.properties["run_time"]) for v in versions} == {
        (1, first_run_time.isoformat())
    }
    progress = {
        row.model: (row.attempt, row.row_count)
        for row in get_build_progress(namespace).collect()
    }
    assert (progress["dim_parts"], progress["fct_orders"]) == ((1, 1), (2, 6))

    assert namespace.table("fct_orders").unused_folders() == [
        f"file:{partial_write_dir}"
    ]

    mtimes_before = files(namespace)
    assert attempt_build(retry_star, namespace, "march") == []
    assert files(namespace) == mtimes_before
    assert attempt_build(retry_star, namespace, "april") == TABLES


@pytest.mark.parametrize(
    "branch, name",
    [
        ("ops-417-add-freight", "OPS_417"),
        ("hotfix", "HOTFIX"),
        ("feature//a.b-9_-x", "FEATURE_A_B_9"),
    ],
)
def test_derives_namespace_from_branch_name(branch, name):
    assert tasks.get_branch_namespace(branch) == name


def test_tasks_run_individually_from_persisted_upstream_tables(
    spark, shop_location, namespace
):
    def run(task):
        return tasks.run_task(Build(StarSchema(spark, shop_location), namespace), task)

    assert tasks.get_task_dependencies()["dim_customers.test"] == ["dim_customers.run"]
    with pytest.raises(LookupError):
        run("dim_customers.run")
    assert [
        run(f"{name}.run").row_count for name in ("dim_nations", "dim_customers")
    ] == [2, 4]
    assert run("dim_customers.test") == tasks.TaskResult(
        "dim_customers.test", "success", None, 0
    )


def test_later_push_overwrites_ticket_namespace(spark, shop_location, environment):
    tasks.stage_build_tasks(spark, shop_location, environment, "ops-417-first-try")
    assert_meets_specification(
        tasks.stage_build_tasks, spark, shop_location, environment=environment
    )
    assert environment.folder.names() == ["ops_417"]
    assert environment.namespace("OPS_417").read(tasks.TASK_LOG_TABLE).count() == 35


def test_single_table_build_logs_failed_checks_and_still_writes(
    spark, odd_location, namespace, caplog
):
    with caplog.at_level(logging.WARNING):
        suppliers_df = single.dim_suppliers(spark, odd_location, namespace)
    assert (
        "unique(supplier_key)" in caplog.text
        and "not_null(supplier_key)" in caplog.text
    )
    assert_same_rows(namespace.read("dim_suppliers"), suppliers_df)


def test_returns_full_orphan_records_per_foreign_key(spark, shop_location):
    orphans = {
        fk: as_tuples(df)
        for fk, df in find_orphans_by_foreign_key(spark, shop_location).items()
    }
    assert orphans["ps_partkey"] == orphans["ps_suppkey"] == [(2, 8, 1, None, None)]
    first_keys = {
        fk: rows[0][0] for fk, rows in orphans.items() if rows and fk[:2] != "ps"
    }
    assert first_keys == {
        "n_regionkey": 1,
        "c_nationkey": 4,
        "o_custkey": 15,
        "l_orderkey": 77,
    }

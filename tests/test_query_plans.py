"""Tests for physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart import StarSchema
from starmart.operators.changes import get_latest_changes
from starmart.operators.joins import join_parent, skew_safe_join
from starmart.operators.merge import filter_by_keys
from starmart.plans.build import Build
from starmart.quality.audit import quality_report
from starmart.reports import customers, daily, sales, stock, suppliers
from starmart.sources.schemas import LINE_FEED
from tests.comparison import assert_same_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    """Return a session with kilobyte-sized skew thresholds and untruncated plan output."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20KB")
    new_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20KB"
    )
    new_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    new_session.conf.set("spark.sql.shuffle.partitions", "32")
    new_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return new_session


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
@pytest.mark.parametrize("how", ["left", "anti"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(session, hot_key, how):
    df = session.range(0, 300_000, 1, 8).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS k", "id"
    )
    totals = df.groupBy("k").agg(F.sum("id").alias("total")).where("total % 3 > 0")

    def uses_skew_join(joined):
        aggregated = (
            joined.groupBy("k").agg(F.max(F.hash("*")).alias("h")).agg(F.max("h"))
        )
        aggregated.collect()
        return "skew=true" in get_executed_plan(aggregated)

    assert uses_skew_join(skew_safe_join(df, totals, "k", how))
    assert not uses_skew_join(df.join(totals, "k", how))


def test_sales_mart_prunes_unused_columns(session, sample_location):
    plan = get_executed_plan(
        StarSchema(session, sample_location)["mart_sales_by_nation_quarter"]
    )
    columns = set(
        re.findall(r"\b([lo]_\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert columns == {
        *("l_orderkey", "l_extendedprice", "l_discount", "l_tax"),
        *("o_orderkey", "o_custkey", "o_orderdate"),
    }


def test_line_fact_filter_is_pushed_down_to_orders_scan(session, sample_location):
    lines = StarSchema(session, sample_location)["fct_order_line_items"]
    plan = get_executed_plan(lines.where(F.col("order_date") >= date(2023, 1, 1)))
    assert "GreaterThanOrEqual(o_orderdate,2023-01-01)" in plan


def test_top_n_queries_apply_window_group_limit_before_shuffle(
    session, sample_location
):
    changes = StarSchema(session, sample_location).sources.staged(LINE_FEED)
    for df in (
        get_latest_changes(changes, ["order_key"]),
        customers.top_customers_by_nation(session, sample_location),
        suppliers.best_offer_by_region(session, sample_location),
    ):
        assert re.search("WindowGroupLimit .* Partial", get_executed_plan(df))


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_rollup,
        sales.sales_growth_by_nation,
        sales.trade_flows_between_nations,
        daily.open_order_backlog,
        daily.rolling_active_customers,
        stock.supply_concentration,
        stock.local_supply_coverage,
        suppliers.margin_by_supplier_nation,
    ],
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    session, sample_location, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas",
        get_executed_plan(job(session, sample_location)),
    )


def test_quality_report_scans_lineitem_at_most_once_per_line_model(
    session, sample_location
):
    plan = get_executed_plan(quality_report(session, sample_location))
    assert len(re.findall("FileScan.*src_lineitem", plan)) == 4
    assert "o_custkey" not in plan


def test_sales_rollup_computes_order_fact_once(session, sample_location):
    assert "src_lineitem" not in get_executed_plan(
        sales.sales_rollup(session, sample_location)
    )


def test_merge_pushes_down_key_range_to_stored_fact(session, shop_location):
    stored = Build(StarSchema(session, shop_location)).publish("fct_order_line_items")
    filtered = filter_by_keys(stored, session.range(14, 16).toDF("order_key"))
    assert (
        "GreaterThanOrEqual(order_key,14), LessThanOrEqual(order_key,15)"
        in get_executed_plan(filtered)
    )


def test_duplicate_order_headers_become_weights_without_fan_out(session, shop_location):
    star = StarSchema(session, shop_location)
    duplicated = star["stg_tpch_orders"].withColumn(
        "copy", F.expr("explode(sequence(1, 1500))")
    )
    star = star.with_stored({"stg_tpch_orders": duplicated.drop("copy")})
    for lines in (
        star.weighted_lines("order_date"),
        star.weighted_keys("fct_order_line_items"),
    ):
        assert lines.count() == star["stg_tpch_lineitems"].count()
        assert (
            lines.agg(F.sum("copies")).first()[0]
            == star["fct_order_line_items"].count()
        )


def test_join_parent_distributes_duplicate_key_fan_out_across_tasks(session):
    child = session.range(300).selectExpr(
        "CASE WHEN id < 200 THEN 1 WHEN id < 290 THEN id END AS k"
    )
    parent = session.range(1550).selectExpr(
        "if(id < 1500, 1, id - 1300) AS k", "id % 3 AS kind"
    )
    joined = join_parent(child, parent, "k")
    expected = child.join(parent, "k", "left")
    assert_same_rows(
        joined.groupBy("k", "kind").count(), expected.groupBy("k", "kind").count()
    )
    partition_counts = joined.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 200 * 1500 / 5


@pytest.mark.parametrize("parent", ["stg_tpch_suppliers", "stg_tpch_parts"])
def test_offer_join_is_salted_when_parent_has_many_duplicates(
    session, shop_location, parent
):
    star = StarSchema(session, shop_location)
    assert "_salt" not in get_executed_plan(star["mart_part_supply_by_nation"])
    duplicated = star[parent].withColumn("copy", F.expr("explode(sequence(1, 200))"))
    star = star.with_stored({parent: duplicated.drop("copy")})
    assert "_salt" in get_executed_plan(star["mart_part_supply_by_nation"])
    assert_same_rows(star.enriched_offers(), star["int_partsupp_enriched"])


def test_salted_offers_match_view_on_dirty_data(spark, odd_location):
    star = StarSchema(spark, odd_location)
    assert_same_rows(star.enriched_offers(), star["int_partsupp_enriched"])

"""Alerts on sudden changes in a supplier's price for a part."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.amounts import safe_divide
from starmart.models.offers import BY_SUPPLIER_RANGE, OFFER_KEY, get_min_unit_costs
from starmart.operators.joins import KeyFilter, skew_safe_join
from starmart.operators.merge import Upsert
from starmart.operators.ordered import OrderedGroups, get_latest_rows
from starmart.sources.price_lists import QUOTE_ORDER, parse_valid_quotes
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import OFFER_FILES, PARTSUPP
from starmart.storage.namespace import Namespace
from starmart.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_inbox,
    start_stream,
)
from starmart.streaming.replay import split_by_arrival_time, replay

ALERTS_TABLE = "offer_price_alerts"
LAST_QUOTES_TABLE = "last_offer_quotes"

ALERT_PERCENT = 20


def detect_price_jumps(
    quotes: DataFrame, threshold_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Return quotes whose cost differs from ``previous_cost`` by more than ``threshold_percent``."""
    cost_change = F.col("supply_cost") - F.col("previous_cost")
    return quotes.where(
        F.abs(cost_change) * 100 > F.col("previous_cost") * threshold_percent
    ).select(
        "record_id",
        "received_at",
        *OFFER_KEY,
        "previous_cost",
        "supply_cost",
        safe_divide(cost_change, "previous_cost").alias("change_rate"),
    )


def watch_quotes(namespace: Namespace, location: str, batch: MicroBatch) -> None:
    """Compare each valid quote in a batch with the previous quote and append any alerts.

    The batch's first quote for a part-supplier pair is compared with the pair's latest quote from
    an earlier batch, falling back to its lowest offer at ``location``. Alerts are committed before
    the latest quotes are updated, so a retry with uncommitted alerts sees the same baseline costs
    as the first attempt.
    """
    alerts_table = namespace.table(ALERTS_TABLE)
    last_quotes_table = namespace.table(LAST_QUOTES_TABLE)
    if not batch.is_new_to(last_quotes_table):
        return
    valid_quotes = parse_valid_quotes(batch.rows).where("supply_cost > 0")
    costs = valid_quotes.select(*OFFER_KEY, *QUOTE_ORDER, "supply_cost")
    quotes = OrderedGroups.of(costs, OFFER_KEY, QUOTE_ORDER, batch.scratch)
    offer_keys = quotes.rows.select(*OFFER_KEY).distinct()
    upsert = Upsert(last_quotes_table, offer_keys, BY_SUPPLIER_RANGE)
    if batch.is_new_to(alerts_table):
        offers = SourceReader(namespace.spark, location).staged(PARTSUPP)
        min_costs = get_min_unit_costs(
            KeyFilter(quotes.rows, "supplier_key", batch.scratch).narrow(offers)
        )
        costs_by_offer = upsert.with_stored(
            min_costs.withColumn("is_quoted", F.lit(False))
        ).groupBy(*OFFER_KEY)
        baseline_costs = costs_by_offer.agg(
            F.max_by("unit_cost", "is_quoted").alias("opening_cost")
        )
        joined = skew_safe_join(
            quotes.with_previous("supply_cost", "in_batch").rows,
            baseline_costs,
            OFFER_KEY,
        )
        with_previous_cost = joined.withColumn(
            "previous_cost", F.coalesce("in_batch", "opening_cost")
        )
        alerts_table.append(
            detect_price_jumps(with_previous_cost), properties=batch.stamp
        )
    latest_quotes = get_latest_rows(quotes.rows, OFFER_KEY, QUOTE_ORDER)
    upsert.commit(
        latest_quotes.selectExpr(
            *OFFER_KEY, "supply_cost AS unit_cost", "true AS is_quoted"
        ),
        batch.stamp,
    )


def start_price_alerts(
    namespace: Namespace, location: str, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the alert stream over raw price list records arriving chronologically in ``inbox``.

    If ``pace`` limits the batch size, records must also be in chronological order across files.
    """
    records = read_inbox(namespace.spark, inbox, OFFER_FILES, pace)
    process_batch = partial(watch_quotes, namespace, location)
    return start_stream(records, namespace, "price_alerts", process_batch, pace)


def stream_offer_price_alerts(
    spark: SparkSession, location: str, num_batches: int = 2
) -> DataFrame:
    """Stream the price lists and return an alert for each cost change of more than 20%."""
    namespace = Namespace.scratch(spark)
    record_batches = split_by_arrival_time(
        SourceReader(spark, location).read(OFFER_FILES), num_batches
    )
    replay(partial(start_price_alerts, namespace, location), record_batches)
    return namespace.table(ALERTS_TABLE).read()

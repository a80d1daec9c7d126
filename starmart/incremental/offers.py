"""Sync the offers table and the procurement report with supplier price lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models.extracts import get_extract_time, filter_since_extract
from starmart.models.offers import BY_SUPPLIER_RANGE, OFFER_KEY
from starmart.models.star_schema import StarSchema
from starmart.operators.merge import Upsert
from starmart.operators.ordered import get_latest_rows
from starmart.plans.build import Build
from starmart.sources.price_lists import QUOTE_ORDER, parse_valid_quotes
from starmart.sources.schemas import OFFER_FILES, PARTSUPP
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize
from starmart.storage.table import Table

OFFERS_TABLE = "offers"
SUPPLY_REPORT = "mart_part_supply_by_nation"

# Report table property holding the checksum of the extract used to initialize the offers.
_OFFERS_FROM = "offers_from"


def merge_quotes(table: Table, raw_quotes: DataFrame) -> DataFrame:
    """Replace each part-supplier pair's offers with its latest valid quote; return the table."""
    latest_quotes = get_latest_rows(
        parse_valid_quotes(raw_quotes), OFFER_KEY, QUOTE_ORDER
    )
    offers = materialize(latest_quotes.select(*PARTSUPP.staged_names))
    return Upsert(table, offers.select(*OFFER_KEY)).commit(offers)


def upsert_offers(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Merge the raw price lists into the offers table and rebuild the procurement report.

    The offers are reinitialized from the extract if it has changed or a build has replaced the
    report. Quotes that predate that build's extract are ignored.
    """
    namespace = namespace or Namespace.scratch(spark)
    table = namespace.table(OFFERS_TABLE)
    report = namespace.table(SUPPLY_REPORT)
    star = StarSchema(spark, location, extracted_at=get_extract_time(report))
    extract_checksum = _compute_checksum(star["stg_tpch_partsupps"])
    if not table.exists() or report.properties().get(_OFFERS_FROM) != extract_checksum:
        table.replace(star["stg_tpch_partsupps"], BY_SUPPLIER_RANGE)
    raw_quotes = filter_since_extract(
        report, star.sources.read(OFFER_FILES), "received_at"
    )
    build = Build(
        star.with_stored({"stg_tpch_partsupps": merge_quotes(table, raw_quotes)}),
        namespace,
    )
    return build.publish(SUPPLY_REPORT, {_OFFERS_FROM: extract_checksum})


def _compute_checksum(df: DataFrame) -> str:
    return str(df.agg(F.sum(F.xxhash64("*").cast("decimal(19,0)"))).first()[0])

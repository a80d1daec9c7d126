"""Validate order line items and split them into clean rows and rows quarantined for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all
from starmart.functions.threads import parallel_map
from starmart.operators.joins import skew_safe_join
from starmart.quality.checks import find_orphan_keys, find_duplicate_keys
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import LINEITEM, ORDERS, PART, SUPPLIER
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize

CLEAN_TABLE = "lineitem_clean"
QUARANTINE_TABLE = "lineitem_quarantine"

# The failure condition of each rule, in the order reasons are reported. Flags prefixed with an
# underscore depend on other rows; see ``_find_invalid_keys``.
_RULES = {
    "bad_amount": "l_quantity IS NULL OR l_extendedprice IS NULL",
    "bad_dates": "l_receiptdate < l_shipdate",
    "bad_key": "l_orderkey IS NULL OR l_linenumber IS NULL OR _repeated",
    "bad_rate": "(l_discount BETWEEN 0 AND 1 AND l_tax BETWEEN 0 AND 1) IS NOT TRUE",
    "no_order": "l_orderkey IS NULL OR _unknown_order",
    "no_part": "l_partkey IS NULL OR _unknown_part",
    "no_supplier": "l_suppkey IS NULL OR _unknown_supplier",
}


def with_quarantine_reasons(
    lines: DataFrame, orders: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add a comma-separated ``reasons`` column of each line's failed rules; empty if it is valid.

    Invalid keys are computed from the key columns alone and materialized so their size is known.
    There are usually few, which lets Spark broadcast them and avoid shuffling the wide line rows.
    """
    invalid_keys = {
        flag: keys.drop("n_records")
        for flag, keys in _find_invalid_keys(lines, orders, parts, suppliers).items()
    }
    flagged_keys = (
        keys.withColumn(flag, F.lit(True)) for flag, keys in invalid_keys.items()
    )
    key_flags = materialize(union_all(flagged_keys))
    flagged = lines
    for flag, keys in invalid_keys.items():
        flagged = skew_safe_join(
            flagged, key_flags.where(flag).select(*keys.columns, flag), keys.columns
        )
    reasons = F.concat_ws(
        ",", *(F.when(F.expr(condition), rule) for rule, condition in _RULES.items())
    )
    return flagged.select(*lines.columns, reasons.alias("reasons"))


def _find_invalid_keys(
    lines: DataFrame, orders: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> dict[str, DataFrame]:
    return {
        "_repeated": find_duplicate_keys(lines, ["l_orderkey", "l_linenumber"]),
        "_unknown_order": find_orphan_keys(lines, "l_orderkey", orders, "o_orderkey"),
        "_unknown_part": find_orphan_keys(lines, "l_partkey", parts, "p_partkey"),
        "_unknown_supplier": find_orphan_keys(
            lines, "l_suppkey", suppliers, "s_suppkey"
        ),
    }


def quarantine_bad_lines(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write every line to either the clean or quarantine table; return the quarantined lines."""
    namespace = namespace or Namespace.scratch(spark)
    reader = SourceReader(spark, location)
    validated = with_quarantine_reasons(
        *parallel_map(spark, reader.read, [LINEITEM, ORDERS, PART, SUPPLIER])
    )
    outputs = {
        CLEAN_TABLE: validated.where("reasons = ''").drop("reasons"),
        QUARANTINE_TABLE: validated.where("reasons != ''"),
    }
    _, quarantined = parallel_map(
        spark, lambda name: namespace.table(name).replace(outputs[name]), outputs
    )
    return quarantined.toDF(*LINEITEM.staged_names, "reasons").select(
        "order_key",
        "line_number",
        "part_key",
        "supplier_key",
        "extended_price",
        "reasons",
    )

"""Ingestion of supplier price lists: raw lines of five unquoted, pipe-delimited fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all
from starmart.operators.joins import skew_safe_join
from starmart.sources.reader import SourceReader
from starmart.sources.schemas import OFFER_FILES, PARTSUPP
from starmart.storage.namespace import Namespace

LOADED = "loaded"
QUOTES_TABLE = "offer_quotes"
QUARANTINE_TABLE = "offer_quotes_quarantine"

# Later files take precedence; within a file, later lines take precedence.
QUOTE_ORDER = ("received_at", "record_id")

_HEADER_PREFIX = "ps_partkey|"

# Valid formats for part key, supplier key, quantity and cost: no signs, no exponents, and no
# more digits than the column's type can hold.
_NUMBER_PATTERNS = (
    "[0-9]{1,18}",
    "[0-9]{1,18}",
    "[0-9]{1,9}",
    r"[0-9]{1,10}(?:\.[0-9]{1,2})?",
)
_VALID_PREFIX_PATTERN = r"\A" + "".join(
    rf" *{pattern} *\|" for pattern in _NUMBER_PATTERNS
)


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``status`` and five typed offer columns, which are null unless the status is ``loaded``.

    The status is the first match among ``blank``, ``header``, ``bad_shape`` (not five fields),
    ``bad_value`` and ``loaded``. Malformed records never fail the job.
    """
    line = F.col("raw_line")
    status = (
        F.when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(line.startswith(_HEADER_PREFIX), "header")
        .when(F.size("_fields") != len(PARTSUPP.fields), "bad_shape")
        .when(~line.rlike(_VALID_PREFIX_PATTERN), "bad_value")
        .otherwise(LOADED)
    )
    *numeric_fields, comment_field = PARTSUPP.fields
    typed_cols = {
        field.staged: F.trim(_loaded_field(index)).try_cast(field.kind)
        for index, field in enumerate(numeric_fields)
    }
    typed_cols[comment_field.staged] = F.nullif(
        _loaded_field(len(numeric_fields)), F.lit("")
    )
    split_records = records.withColumn("_fields", F.split(line, r"\|"))
    return (
        split_records.withColumn("status", status)
        .withColumns(typed_cols)
        .drop("_fields")
    )


def _loaded_field(index: int) -> Column:
    return F.when(F.col("status") == LOADED, F.get("_fields", index))


def parse_valid_quotes(records: DataFrame) -> DataFrame:
    """Return the valid records as typed offers, with their source metadata."""
    valid_records = parse_records(records).where(F.col("status") == LOADED)
    return valid_records.select(
        "record_id", "file_name", "received_at", *PARTSUPP.staged_names
    )


def load_records(
    records: DataFrame, namespace: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Append new records to the quotes table or the quarantine table, and return both tables.

    The load is idempotent: each table skips existing record IDs, so it is safe to rerun or resume.
    """
    rejected = parse_records(records).where(F.col("status") != LOADED)
    return (
        _append_new(namespace, QUOTES_TABLE, parse_valid_quotes(records)),
        _append_new(
            namespace, QUARANTINE_TABLE, rejected.select(*records.columns, "status")
        ),
    )


def _append_new(namespace: Namespace, table_name: str, df: DataFrame) -> DataFrame:
    table = namespace.table(table_name)
    if table.exists():
        df = skew_safe_join(df, table.read().select("record_id"), "record_id", "anti")
    return table.append(df)


def load_offer_files(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load the raw price lists and return every stored record's status and typed values."""
    records = SourceReader(spark, location).read(OFFER_FILES)
    quotes, quarantine = load_records(records, namespace or Namespace.scratch(spark))
    stored_records = union_all([quotes.withColumn("status", F.lit(LOADED)), quarantine])
    return stored_records.select("record_id", "status", *PARTSUPP.staged_names)

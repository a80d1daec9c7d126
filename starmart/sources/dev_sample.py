"""A small, referentially consistent sample of the sources for development builds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import sum_or_zero
from starmart.functions.frames import union_all
from starmart.operators.joins import skew_safe_join
from starmart.sources.reader import EXTRACT_PREFIX, SourceReader
from starmart.sources.schemas import CUSTOMER, EXTRACT_SOURCES, LINEITEM, ORDERS, Source
from starmart.storage.namespace import Namespace

_SAMPLED_SOURCES = (CUSTOMER, ORDERS, LINEITEM)
_HASH_BUCKETS = 2**32


def is_sampled(key_col: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes only key and seed, stable across runs and tables."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), key_col), F.lit(_HASH_BUCKETS)
    )
    return F.col(key_col).isNotNull() & (bucket < int(fraction * _HASH_BUCKETS))


def write_sample(
    reader: SourceReader, namespace: Namespace, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write sampled customers with all their orders and line items, and return the three tables."""

    def write_table(source: Source, df: DataFrame) -> DataFrame:
        return namespace.table(EXTRACT_PREFIX + source.name).replace(df)

    sampled_customers = reader.read(CUSTOMER).where(
        is_sampled("c_custkey", fraction, seed)
    )
    customers = write_table(CUSTOMER, sampled_customers)
    # The same predicate drops most orders at the scan; the semi join only removes orphaned orders.
    candidate_orders = reader.read(ORDERS).where(
        is_sampled("o_custkey", fraction, seed)
    )
    customer_keys = customers.selectExpr("c_custkey AS o_custkey").distinct()
    orders = write_table(
        ORDERS, skew_safe_join(candidate_orders, customer_keys, "o_custkey", "semi")
    )
    order_keys = orders.selectExpr("o_orderkey AS l_orderkey").distinct()
    lines = write_table(
        LINEITEM,
        skew_safe_join(reader.read(LINEITEM), order_keys, "l_orderkey", "semi"),
    )
    return customers, orders, lines


def link_unsampled_sources(reader: SourceReader, namespace: Namespace) -> None:
    """Publish views of the five unsampled sources so ``catalog:<schema>`` has every source."""
    for source in EXTRACT_SOURCES:
        if source not in _SAMPLED_SOURCES:
            namespace.publish_view(
                EXTRACT_PREFIX + source.name, reader.read_sql(source)
            )


def sample_sources_for_dev(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of customers with their orders and line items.

    Return row counts per customer. If ``namespace`` is provided, it can then be used as the source
    location of a build.
    """
    reader = SourceReader(spark, location)
    if namespace:
        link_unsampled_sources(reader, namespace)
    target = namespace or Namespace.scratch(spark)
    customers, orders, lines = write_sample(reader, target, fraction, seed)
    order_counts = orders.groupBy(
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderkey").alias("l_orderkey"),
    ).agg(F.count("*").alias("order_rows"))
    line_counts = lines.groupBy("l_orderkey").agg(F.count("*").alias("line_rows"))
    customer_counts = customers.selectExpr(
        "c_custkey AS customer_key", "1 AS customer_rows"
    )
    row_counts = union_all(
        [customer_counts, skew_safe_join(order_counts, line_counts, "l_orderkey")]
    )
    count_cols = ("customer_rows", "order_rows", "line_rows")
    return row_counts.groupBy("customer_key").agg(
        *(sum_or_zero(name, "bigint").alias(name) for name in count_cols)
    )

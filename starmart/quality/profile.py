"""Column profiles for the data catalog. Each scans its input once, regardless of column count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import create_literal_df, union_all
from starmart.models.star_schema import StarSchema
from starmart.storage.namespace import Namespace

PROFILED_MODELS = ("fct_order_line_items", "fct_orders")


def profile_value_ranges(df: DataFrame) -> DataFrame:
    """Return each column's position, row and null counts, and min and max cast to strings."""
    profile_exprs = (
        f"""named_struct(
            'column_name', '{column}', 'column_index', {index},
            'row_count', count(*), 'null_count', count(*) - count({column}),
            'min_value', cast(min({column}) AS string),
            'max_value', cast(max({column}) AS string))"""
        for index, column in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").select(
        F.inline("columns")
    )


def profile_value_frequencies(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its top value's frequency."""
    # Use epoch microseconds, since local timestamp strings are ambiguous when DST ends.
    string_columns = [
        (F.unix_micros(name) if dtype == "timestamp" else F.col(name))
        .cast("string")
        .alias(name)
        for name, dtype in df.dtypes
    ]
    unpivoted = df.select(string_columns).unpivot(
        [], df.columns, "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("n")
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, n bigint",
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("sum(if(value IS NULL, n, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.expr("max(if(value IS NULL, 0, n))").alias("top_value_rows"),
        )
    )


def profile_mart_columns(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Profile every column of the two fact tables: nulls, distinct values and key skew."""
    star = StarSchema(spark, location, marts=marts)
    return union_all(
        profile_value_frequencies(star[model]).select(F.lit(model).alias("model"), "*")
        for model in PROFILED_MODELS
    )

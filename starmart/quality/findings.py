"""Jobs that run the generic checks on the mart and return the failing rows, keys or values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all
from starmart.models.definitions import STAGING_VIEWS
from starmart.models.star_schema import StarSchema
from starmart.quality import checks
from starmart.quality.declared import (
    ACCEPTED_VALUES,
    COMPOSITE_GRAINS,
    FOREIGN_KEYS,
    MODEL_CHECKS,
)
from starmart.sources.reader import SourceReader
from starmart.storage.namespace import Namespace


def check_not_null(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    model: str = "fct_orders",
    column: str = "net_revenue",
) -> DataFrame:
    """Return a model's rows where ``column`` is null (by default, orders with null revenue)."""
    return checks.null_rows(StarSchema(spark, location, marts=marts)[model], column)


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """List duplicate primary keys in the staging views, which would cause join fan-out."""
    star = StarSchema(spark, location)
    return union_all(
        checks.repeated_values(star[model], check.column).select(
            F.lit(model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("key_value"),
            "n_records",
        )
        for model in STAGING_VIEWS
        for check in MODEL_CHECKS.get(model, ())
        if check.name == "unique"
    )


def check_grain(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """List duplicate composite keys that violate the grains declared in ``COMPOSITE_GRAINS``."""
    star = StarSchema(spark, location, marts=marts)
    return union_all(
        checks.find_duplicate_keys(star.weighted_keys(model), grain)
        .toDF("key_1", "key_2", "n_records")
        .select(F.lit(model).alias("model"), "*")
        for model, grain in COMPOSITE_GRAINS.items()
    )


def check_relationship(spark: SparkSession, location: str) -> DataFrame:
    """List orphan foreign key values; see ``find_orphans_by_foreign_key`` for the full rows."""
    read = SourceReader(spark, location).read
    return union_all(
        checks.find_orphan_keys(read(fk.child), fk.foreign_key, read(fk.parent), fk.key)
        .toDF("missing_key", "child_rows")
        .select(F.lit(fk.foreign_key).alias("child_column"), "*")
        for fk in FOREIGN_KEYS
    )


def find_orphans_by_foreign_key(
    spark: SparkSession, location: str
) -> dict[str, DataFrame]:
    """Return the full child rows that violate each foreign key, keyed by child column name."""
    read = SourceReader(spark, location).read
    return {
        fk.foreign_key: checks.find_orphan_rows(
            read(fk.child), fk.foreign_key, read(fk.parent), fk.key
        )
        for fk in FOREIGN_KEYS
    }


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """List codes that do not exactly match an accepted value and would split report groups."""
    reader = SourceReader(spark, location)
    return union_all(
        checks.find_unaccepted_values(reader.read(source), column, accepted_values)
        .toDF("bad_value", "n_records")
        .select(F.lit(column).alias("column_name"), "*")
        for source, columns in ACCEPTED_VALUES.items()
        for column, accepted_values in columns.items()
    )

"""Release from a dirty extract by quarantining key violations before the validated build."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all, drop_null_rows
from starmart.functions.threads import parallel_map
from starmart.models.releases import read_current_tables
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import skew_safe_join
from starmart.plans.build import Build
from starmart.plans.full import BuildResult, control_totals, release
from starmart.quality.checks import find_duplicate_keys
from starmart.quality.declared import get_source_key
from starmart.sources.reader import CATALOG_SCHEME, EXTRACT_PREFIX, SourceReader
from starmart.sources.schemas import EXTRACT_SOURCES, Source
from starmart.storage.files import Folder
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize, scratch_folder

SCREENED_PREFIX = "screened_"
QUARANTINE_PREFIX = "quarantined_"


class NotReleasedError(RuntimeError):
    """Raised when a model failed or was skipped, so other builds cannot be based on this one."""


def split_by_key_validity(
    df: DataFrame, key_columns: list[str], scratch_dir: Folder | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, one per key, and quarantined rows with a ``reason``.

    The reason is ``null_key``, ``conflict`` for all rows of a key whose rows differ, or ``copy``
    for all but one of a key's exact duplicates. Full rows are compared only for duplicate keys.
    """
    non_null_rows = drop_null_rows(df, *key_columns)
    duplicate_keys = materialize(
        find_duplicate_keys(non_null_rows, key_columns).select(*key_columns),
        scratch_dir,
    )
    # Materialize so that a task retry cannot assign different row IDs.
    duplicates = skew_safe_join(non_null_rows, duplicate_keys, key_columns, "semi")
    duplicates = materialize(
        duplicates.withColumn("_row", F.monotonically_increasing_id()), scratch_dir
    )
    row_struct = F.struct(*df.columns)
    key_stats = duplicates.groupBy(*key_columns).agg(
        F.min("_row").alias("_first"),
        (F.min(row_struct) != F.max(row_struct)).alias("_differ"),
    )
    reason = F.expr(
        "CASE WHEN _differ THEN 'conflict' WHEN _row > _first THEN 'copy' END"
    )
    classified = skew_safe_join(duplicates, key_stats, key_columns).select(
        *df.columns, reason.alias("reason")
    )
    null_key_rows = df.where(" OR ".join(f"{column} IS NULL" for column in key_columns))
    valid_dfs = [
        skew_safe_join(non_null_rows, duplicate_keys, key_columns, "anti"),
        classified.where("reason IS NULL").drop("reason"),
    ]
    quarantined_dfs = [
        null_key_rows.withColumn("reason", F.lit("null_key")),
        drop_null_rows(classified, "reason"),
    ]
    return union_all(valid_dfs), union_all(quarantined_dfs)


def release_screened(
    namespace: Namespace,
    location: str,
    run_time: datetime | None = None,
    extracted_at: datetime | None = None,
) -> BuildResult:
    """Write each source's valid and quarantined rows, then build, check and release the valid rows.

    The build was released if and only if the result's ``passed`` is true.
    """
    spark = namespace.spark
    reader = SourceReader(spark, location)
    scratch_dir = scratch_folder(spark, "screening")

    def screen_source(source: Source) -> None:
        splits = split_by_key_validity(
            reader.read(source), get_source_key(source), scratch_dir
        )
        for prefix, df in zip((SCREENED_PREFIX, QUARANTINE_PREFIX), splits):
            namespace.table(prefix + source.name).replace(df)

    try:
        parallel_map(spark, screen_source, EXTRACT_SOURCES)
    finally:
        scratch_dir.discard()
    screened_location = CATALOG_SCHEME + namespace.schema
    star = StarSchema.for_build(
        spark,
        screened_location,
        namespace,
        run_time,
        extracted_at,
        prefix=SCREENED_PREFIX,
    )
    return release(Build(star, namespace))


def screen_and_release(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    run_time: datetime | None = None,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Release the star schema from rows with valid keys and return row counts per source and table.

    Raises ``NotReleasedError`` if the build did not pass.
    """
    namespace = namespace or Namespace.scratch(spark)
    if not release_screened(namespace, location, run_time, extracted_at).passed:
        raise NotReleasedError(f"The build of {namespace.schema} did not pass")

    def count_source_rows(source: Source) -> DataFrame:
        valid_df, quarantined_df = (
            namespace.table(prefix + source.name).read()
            for prefix in (SCREENED_PREFIX, QUARANTINE_PREFIX)
        )
        return union_all([valid_df, quarantined_df]).agg(
            F.lit(EXTRACT_PREFIX + source.name).alias("table_name"),
            F.count_if(F.isnull("reason")).alias("row_count"),
            F.count("reason").alias("quarantined_rows"),
        )

    table_totals = control_totals(read_current_tables(namespace)).withColumnRenamed(
        "model", "table_name"
    )
    return union_all([*map(count_source_rows, EXTRACT_SOURCES), table_totals])

"""The data catalog: a single table of model and column metadata for a namespace."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.frames import create_literal_df
from starmart.functions.threads import parallel_map
from starmart.models.definitions import MODELS, StagingView
from starmart.plans.full import run_marts
from starmart.quality.declared import MODEL_CHECKS
from starmart.sources.reader import EXTRACT_PREFIX
from starmart.storage.namespace import Namespace

CATALOG_TABLE = "model_catalog"

_SCHEMA = """
    model string, column_name string, column_index int, data_type string, stored_as string,
    row_count bigint, parents string, checks string, model_description string,
    column_description string"""


def store_catalog(namespace: Namespace) -> DataFrame:
    """Overwrite the catalog table of a built namespace with one row per model and column.

    Columns, types and descriptions are read from the published views, not from the definitions.
    """

    def get_catalog_rows(name: str) -> list[tuple]:
        namespace.register(name)
        model, df = MODELS[name], namespace.read(name)
        is_staging_view = isinstance(model, StagingView)
        parents = (
            [EXTRACT_PREFIX + model.source.name] if is_staging_view else model.parents
        )
        model_metadata = model.stored_as, df.count(), ",".join(sorted(parents))
        description = namespace.spark.catalog.getTable(
            f"{namespace.schema}.{name}"
        ).description
        return [
            (
                *(
                    name,
                    column.name,
                    index,
                    column.dataType.simpleString(),
                    *model_metadata,
                ),
                *(
                    _format_column_checks(name, column.name),
                    description,
                    column.metadata.get("comment"),
                ),
            )
            for index, column in enumerate(df.schema, start=1)
        ]

    catalog_rows = [
        row
        for rows in parallel_map(namespace.spark, get_catalog_rows, MODELS)
        for row in rows
    ]
    catalog = create_literal_df(namespace.spark, catalog_rows, _SCHEMA).coalesce(1)
    return namespace.table(CATALOG_TABLE).replace(catalog)


def _format_column_checks(model: str, column: str) -> str | None:
    names = (
        check.name for check in MODEL_CHECKS.get(model, ()) if check.column == column
    )
    return ",".join(sorted(names)) or None


def publish_catalog(
    spark: SparkSession, location: str, namespace: Namespace | None = None
) -> DataFrame:
    """Build all models and publish their columns with types, checks, parents and descriptions."""
    namespace = namespace or Namespace.scratch(spark)
    run_marts(spark, location, namespace)
    return store_catalog(namespace)

"""Steps for publishing models to a namespace, shared by all build strategies."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.threads import with_local_properties
from starmart.models.definitions import MODELS, TABLES
from starmart.models.descriptions import describe_model
from starmart.models.extracts import HIGH_WATER_MARK
from starmart.models.star_schema import StarSchema
from starmart.storage.namespace import Namespace
from starmart.storage.table import Table

Result = TypeVar("Result")


class Build:
    """Publishes the models of a star schema. Downstream models read the stored upstream tables."""

    def __init__(self, star: StarSchema, namespace: Namespace | None = None):
        self.star = star.with_stored({})
        self.namespace = namespace or Namespace.scratch(star.spark)

    def publish(
        self,
        name: str,
        properties: Mapping | None = None,
        validate: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Replace a model's view or table and return its rows.

        ``validate`` runs before readers can see the rows; if it raises, the old version is kept.
        A parent table that this build has neither published nor reused is computed on demand.
        """
        if name not in TABLES:
            df = self.star[name]
            if validate:
                validate(df)
            description = describe_model(name, df.columns)
            self.namespace.publish_view(name, self.star.view_sql(name), description)
            return df
        model = MODELS[name]
        df = self.star.compute(name)
        watermark = self.star.extracted_at
        timestamps = {
            "run_time": self.star.run_time.isoformat(),
            HIGH_WATER_MARK: watermark and watermark.isoformat(),
        }
        self.star.stored[name] = self.namespace.table(name).replace(
            model.for_storage(df),
            model.partitioning,
            {**timestamps, **(properties or {})},
            validate,
            describe_model(name, df.columns),
            model.gather,
        )
        return self.star.stored[name]

    def ensure_table(self, name: str, properties: Mapping | None = None) -> Table:
        """Return a model's table, publishing it first if it does not exist in the namespace."""
        table = self.namespace.table(name)
        if not table.exists():
            self.publish(name, properties)
        return table

    def reuse(self, names: Iterable[str]) -> None:
        """Load the named table models as written by a previous run. Views are ignored."""
        for name in names:
            if name in TABLES:
                self.star.stored[name] = self.namespace.table(name).read()


def run_in_dependency_order(
    spark: SparkSession,
    names: Iterable[str],
    step: Callable[[str, list[Result]], Result],
) -> dict[str, Result]:
    """Call ``step(model_name, parent_results)`` for each of the named models.

    Independent models run concurrently, so small dimensions don't leave the cluster idle. If a
    step raises, the models that don't depend on it finish before the exception propagates.
    """
    selected = set(names)
    futures: dict[str, Future] = {}

    def run_after_parents(name: str) -> Result:
        parents = [parent for parent in MODELS[name].parents if parent in selected]
        return step(name, [futures[parent].result() for parent in parents])

    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        for name in MODELS:
            if name in selected:
                futures[name] = pool.submit(
                    with_local_properties(spark, run_after_parents), name
                )
    return {name: future.result() for name, future in futures.items()}

"""Expose the models for a source location as lazy DataFrames."""

from collections.abc import Iterator, Mapping
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.models.definitions import MODELS, IntermediateView, MartTable, StagingView
from starmart.models.extracts import EXTRACT_TIME, resolve_run_time
from starmart.models.facts import line_measures, order_fact_from_measures
from starmart.models.intermediate import (
    apply_sql,
    enriched_offers,
    join_lines_with_orders,
)
from starmart.models.releases import read_current_tables
from starmart.models.revenue import STANDARD_RULE, RevenueRule
from starmart.operators.joins import join_dimension, weight_by_parent, with_copies
from starmart.session import enable_skew_join_optimization
from starmart.sources.reader import EXTRACT_PREFIX, SourceReader
from starmart.sources.schemas import Source
from starmart.storage.namespace import Namespace


class StarSchema:
    """Provides read-only access to any model by name, e.g. ``star["fct_orders"]``.

    Tables materialized in the ``marts`` namespace are read from there, so reports skip the
    upstream joins. Any other model is a single query plan over the sources, so Spark can apply
    column pruning and predicate pushdown.

    ``extracted_at`` is the high-water mark up to which the sources include all changes. It defaults
    to ``run_time`` if one is passed, and is otherwise unknown.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_time: datetime | None = None,
        rule: RevenueRule = STANDARD_RULE,
        prefix: str = EXTRACT_PREFIX,
        marts: Namespace | None = None,
        extracted_at: datetime | None = None,
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.sources = SourceReader(spark, location, prefix)
        self.run_time = run_time or EXTRACT_TIME
        self.extracted_at = extracted_at or run_time
        self.rule = rule
        self.stored: dict[str, DataFrame] = read_current_tables(marts) if marts else {}

    @classmethod
    def for_build(
        cls,
        spark: SparkSession,
        location: str,
        namespace: Namespace | None,
        run_time: datetime | None = None,
        extracted_at: datetime | None = None,
        **options,
    ) -> "StarSchema":
        """Create the star schema for a build. With a namespace, the run time defaults to now."""
        star = cls(spark, location, run_time, extracted_at=extracted_at, **options)
        return star.at(resolve_run_time(namespace, run_time))

    def __getitem__(self, name: str) -> DataFrame:
        if name == "fct_order_line_items" and name not in self.stored:
            # Bit-packing would prevent column pruning in the file scan.
            return self._line_fact(packed=False)
        return self.whole(name)

    def whole(self, name: str) -> DataFrame:
        """Return a model, optimized for jobs that read most of its columns."""
        return self.stored[name] if name in self.stored else self.compute(name)

    def with_stored(self, stored: Mapping[str, DataFrame]) -> "StarSchema":
        """Return a copy that also uses the given materialized models."""
        clone = copy(self)
        clone.stored = {**self.stored, **stored}
        return clone

    def at(self, run_time: datetime) -> "StarSchema":
        """Return a copy with the given run time."""
        clone = self.with_stored({})
        clone.run_time = run_time
        return clone

    def compute(self, name: str) -> DataFrame:
        """Compute a model from its parents, even if it is already materialized."""
        model = MODELS[name]
        if isinstance(model, StagingView):
            return self.sources.staged(model.source)
        self.sources.open(self._sources_behind(name))
        if name == "fct_orders" and "fct_order_line_items" not in self.stored:
            # With no materialized line fact, pre-aggregate to avoid joining every line.
            measures = line_measures(self["int_lineitem_revenue"])
            return order_fact_from_measures(self["stg_tpch_orders"], measures)
        if name == "fct_order_line_items":
            return self._line_fact(packed=True)
        if name == "mart_part_supply_by_nation":
            return model.compute(self.enriched_offers())
        parent_dfs = [self[parent] for parent in model.parents]
        if isinstance(model, IntermediateView):
            return apply_sql(model.query, *parent_dfs, **self._settings(model))
        return model.compute(*parent_dfs)

    def enriched_offers(self) -> DataFrame:
        """Return the rows of ``int_partsupp_enriched`` for reports that do a full scan.

        Unlike the view, this spreads skewed supplier and part keys across tasks.
        """
        offers = self["stg_tpch_partsupps"]
        parts = self["stg_tpch_parts"]
        nations = self.compute("dim_nations")
        suppliers = self["stg_tpch_suppliers"].join(nations, "nation_key", "left")
        return enriched_offers(offers, parts, suppliers)

    def weighted_lines(self, *header_columns: str) -> DataFrame:
        """Return a weighted line fact for aggregations that need only some header columns.

        Each row represents ``copies`` fact rows, so duplicate headers cause no fan-out.
        """
        if "fct_order_line_items" in self.stored:
            return with_copies(self["fct_order_line_items"])
        lines = self["int_lineitem_revenue"]
        orders = self["stg_tpch_orders"]
        return join_dimension(lines, orders, "order_key", *header_columns)

    def weighted_keys(self, name: str) -> DataFrame:
        """Return rows with a model's key columns, each representing ``copies`` model rows.

        This is all that key checks need, so joined tables are reduced to row counts per key.
        """
        if name in self.stored:
            return with_copies(self[name])
        if name in ("int_order_line_items_joined", "fct_order_line_items"):
            return weight_by_parent(
                self["int_lineitem_revenue"], self["stg_tpch_orders"], "order_key"
            )
        if name == "int_partsupp_enriched":
            nations = self.compute("dim_nations")
            suppliers = self["stg_tpch_suppliers"].join(nations, "nation_key", "left")
            offers = join_dimension(
                self["stg_tpch_partsupps"], suppliers, "supplier_key"
            )
            return join_dimension(offers, self["stg_tpch_parts"], "part_key")
        return with_copies(self["stg_tpch_orders" if name == "fct_orders" else name])

    def view_sql(self, name: str) -> str:
        """Return a view's SQL with its parents inlined, so that it depends only on the sources."""
        model = MODELS[name]
        if isinstance(model, MartTable):
            raise ValueError(f"{name} is a table, not a view")
        if isinstance(model, StagingView):
            return self.sources.staged_sql(model.source)
        subqueries = (f"({self.view_sql(parent)})" for parent in model.parents)
        return model.query(*subqueries, **self._settings(model))

    def _line_fact(self, packed: bool) -> DataFrame:
        """Compute the line fact with a skew-safe join, which the catalog view cannot use."""
        lines = self["int_lineitem_revenue"]
        orders = self["stg_tpch_orders"]
        joined = join_lines_with_orders(
            lines, orders, self.run_time, self.rule if packed else None
        )
        return MODELS["fct_order_line_items"].compute(joined)

    def _sources_behind(self, name: str) -> Iterator[Source]:
        model = MODELS[name]
        if isinstance(model, StagingView):
            yield model.source
        for parent in model.parents:
            if parent not in self.stored:
                yield from self._sources_behind(parent)

    def _settings(self, model: IntermediateView) -> dict:
        return {setting: getattr(self, setting) for setting in model.settings}

"""A sales and procurement data mart for Spark: star schema, reports, quality checks and jobs."""

from starmart.models.star_schema import StarSchema
from starmart.storage.namespace import Environment, Namespace

__all__ = ["Environment", "Namespace", "StarSchema"]

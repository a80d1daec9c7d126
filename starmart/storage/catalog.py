"""Spark SQL quoting helpers and catalog view management."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


def quoted(identifier: str) -> str:
    """Quote an identifier or path for use in Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_relation(path: str) -> str:
    """Format a Parquet path as a relation for use in a FROM clause."""
    return f"parquet.{quoted(path)}"


@dataclass(frozen=True)
class RelationDescription:
    """The grain of a view or table and its column descriptions, in column order."""

    grain: str
    columns: dict[str, str]


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in the session catalog, created lazily with its first view and never on read."""

    spark: SparkSession
    name: str
    location: str

    def has_view(self, view: str) -> bool:
        """Return whether the view exists in the session catalog."""
        return self.spark.catalog.tableExists(f"{self.name}.{view}")

    def define_view(
        self, view: str, query: str, description: RelationDescription | None = None
    ) -> None:
        """Create or alter a view, adding comments from ``description`` if provided.

        ALTER is a single catalog operation, whereas CREATE OR REPLACE briefly drops the view.
        """
        create_or_alter = self._alter if self.has_view(view) else self._create
        create_or_alter(f"{self.name}.{view}", query, description)

    def drop_view(self, view: str) -> None:
        """Drop a view if it exists."""
        if self.has_view(view):
            self.spark.sql(f"DROP VIEW {self.name}.{view}")

    def _create(
        self, view: str, query: str, description: RelationDescription | None
    ) -> None:
        comments = ""
        if description:
            columns = ", ".join(
                f"{quoted(name)} COMMENT {string_literal(comment)}"
                for name, comment in description.columns.items()
            )
            comments = f"({columns}) COMMENT {string_literal(description.grain)}"
        location = string_literal(self.location)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {location}")
        self.spark.sql(f"CREATE VIEW {view} {comments} AS {query}")

    def _alter(
        self, view: str, query: str, description: RelationDescription | None
    ) -> None:
        if description:
            # ALTER VIEW can't set column comments, but inherits them from a union's first branch.
            fields = ", ".join(
                f"{quoted(name)}: {dtype} COMMENT {string_literal(description.columns[name])}"
                for name, dtype in self.spark.sql(query).dtypes
            )
            empty_query = (
                f"SELECT inline(cast(array() AS array<struct<{fields}>>)) WHERE false"
            )
            query = f"{empty_query} UNION ALL ({query})"
            grain = string_literal(description.grain)
            self.spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ('comment' = {grain})")
        self.spark.sql(f"ALTER VIEW {view} AS {query}")

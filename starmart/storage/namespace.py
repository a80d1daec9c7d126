"""Environments and namespaces that isolate production, branch and developer builds."""

import re
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.catalog import CatalogSchema, RelationDescription
from starmart.storage.files import Folder
from starmart.storage.records import RecordLog
from starmart.storage.scratch import scratch_folder
from starmart.storage.table import Table


class Environment:
    """A deployment target such as ``dev``, ``stage`` or ``prod``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        if not re.fullmatch("[A-Za-z][A-Za-z0-9]*", name):
            raise ValueError(
                f"An environment's name is a letter plus letters or digits: {name!r}"
            )
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, root) / name.lower()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Environment":
        """Create a temporary environment whose files are deleted when the application exits."""
        return cls(
            spark,
            scratch_folder(spark, "environment").path,
            f"scratch{uuid4().hex[:12]}",
        )

    def namespace(self, name: str) -> "Namespace":
        """Return a namespace by its case-insensitive name."""
        return Namespace(self, name)


class Namespace:
    """One build's views and tables, backed by a folder and the schema ``<environment>_<name>``."""

    def __init__(self, environment: Environment, name: str):
        self.spark = environment.spark
        self.environment = environment
        self.name = _validate_name(name)
        self.schema = f"{environment.name}_{name}".lower()
        self.folder = environment.folder / name.lower()
        self._catalog = CatalogSchema(
            self.spark, self.schema, f"{self.folder.path}/_catalog"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace in a temporary environment."""
        return Environment.scratch(spark).namespace("marts")

    def table(self, name: str) -> Table:
        """Return a handle to a table in this namespace, whether or not it is published."""
        return Table(self.folder / _validate_name(name).lower(), self._catalog, name)

    def table_names(self) -> list[str]:
        """List the published tables."""
        names = (name for name in self.folder.names() if name[0].isalnum())
        return [name for name in names if self.table(name).exists()]

    def publish_view(
        self, name: str, query: str, description: RelationDescription | None = None
    ) -> None:
        """Create or replace a view and persist its definition, not its data, across sessions."""
        self._catalog.define_view(_validate_name(name), query, description)
        log = self._definitions(name)
        description_dict = description and asdict(description)
        log.add(
            {
                "number": log.last_number() + 1,
                "query": query,
                "description": description_dict,
            }
        )

    def view_names(self) -> list[str]:
        """List the published views."""
        names = (self.folder / "_views").names()
        return [name for name in names if self._definitions(name).latest()]

    def register(self, name: str) -> None:
        """Register a published table or view in the session catalog if it is not there yet."""
        if self._catalog.has_view(_validate_name(name)):
            return
        view = self._definitions(name).latest()
        if view is None:
            self.table(name).register()
        else:
            description = view["description"] and RelationDescription(
                **view["description"]
            )
            self._catalog.define_view(name, view["query"], description)

    def read(self, name: str) -> DataFrame:
        """Read a view or table by its name in the catalog, as a SQL user would."""
        return self.spark.table(f"{self.schema}.{_validate_name(name)}")

    def log(self, name: str) -> RecordLog:
        """Return a log for a job's namespace-level metadata."""
        return RecordLog(self.folder / f"_logs/{_validate_name(name)}")

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint path for a stream that writes to this namespace."""
        return f"{self.folder.path}/_checkpoints/{_validate_name(stream_name)}"

    def _definitions(self, view: str) -> RecordLog:
        return RecordLog(self.folder / f"_views/{view.lower()}")


def _validate_name(name: str) -> str:
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"A name is a letter or digit plus letters, digits or '_': {name!r}"
        )
    return name

"""Read source tables and conform them to their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import utc_date_sql
from starmart.functions.threads import parallel_map
from starmart.sources.schemas import AMOUNT, SOURCES, Field, Source
from starmart.storage.catalog import parquet_relation
from starmart.storage.files import Folder

EXTRACT_PREFIX = "src_"
CATALOG_SCHEME = "catalog:"


class MissingColumnError(ValueError):
    """Raised when a source is missing a column required by its declared schema."""


class SourceReader:
    """Reads sources from a folder of ``<table>.parquet`` datasets or from ``catalog:<schema>``."""

    def __init__(
        self, spark: SparkSession, location: str, prefix: str = EXTRACT_PREFIX
    ):
        self.spark = spark
        self._location = str(location)
        self._in_catalog = self._location.startswith(CATALOG_SCHEME)
        self._prefix = prefix
        self._scans: dict[str, DataFrame] = {}

    def open(self, sources: Iterable[Source]) -> None:
        """Load the sources' file listings and schemas in parallel instead of on first use."""
        uncached = {source for source in sources if source.name not in self._scans}
        parallel_map(self.spark, self._scan, uncached)

    def read(self, source: Source) -> DataFrame:
        """Read a source conformed to its declared schema, keeping the source column names."""
        return self._scan(source).selectExpr(
            *self._select_list(source, source.stored_names)
        )

    def staged(self, source: Source) -> DataFrame:
        """Read a source conformed to its declared schema, using the business column names."""
        return self._scan(source).selectExpr(
            *self._select_list(source, source.staged_names)
        )

    def read_sql(self, source: Source) -> str:
        """Return the SQL equivalent of ``read``, for use in a view definition."""
        return self._query(source, source.stored_names)

    def staged_sql(self, source: Source) -> str:
        """Return the SQL equivalent of ``staged``, for use in a view definition."""
        return self._query(source, source.staged_names)

    def _query(self, source: Source, aliases: list[str]) -> str:
        table_or_path = self._address(source)
        relation = (
            table_or_path if self._in_catalog else parquet_relation(table_or_path)
        )
        return f"SELECT {', '.join(self._select_list(source, aliases))} FROM {relation}"

    def _address(self, source: Source) -> str:
        name = self._prefix + source.name if source.in_extract else source.name
        if self._in_catalog:
            return f"{self._location.removeprefix(CATALOG_SCHEME)}.{name}"
        return f"{Folder(self.spark, self._location).path}/{name}.parquet"

    def _scan(self, source: Source) -> DataFrame:
        # Caching the file listing also ensures that all models in a run see the same files.
        if source.name not in self._scans:
            read_fn = self.spark.table if self._in_catalog else self.spark.read.parquet
            self._scans[source.name] = read_fn(self._address(source))
        return self._scans[source.name]

    def _select_list(self, source: Source, aliases: list[str]) -> list[str]:
        dtypes = {name.lower(): dtype for name, dtype in self._scan(source).dtypes}
        missing = [
            f.stored for f in source.fields if f.stored not in dtypes and not f.optional
        ]
        if missing:
            raise MissingColumnError(
                f"{source.name} lacks required columns: {', '.join(missing)}"
            )
        return [
            f"{_conform_field_sql(field, dtypes.get(field.stored))} AS {alias}"
            for field, alias in zip(source.fields, aliases)
        ]


def _conform_field_sql(field: Field, actual_type: str | None) -> str:
    """Build a field's SQL, casting only on a type mismatch since casts block predicate pushdown."""
    if actual_type is None:
        return f"cast(NULL AS {field.kind})"
    if actual_type == field.kind:
        return field.stored
    if (actual_type, field.kind) == ("timestamp", "date"):
        return utc_date_sql(field.stored)
    if (actual_type, field.kind) == ("timestamp_ntz", "timestamp"):
        return f"cast(concat(cast({field.stored} AS string), 'Z') AS timestamp)"
    if (actual_type, field.kind) == ("double", AMOUNT):
        return _amount_from_double(field.stored)
    return f"try_cast({field.stored} AS {field.kind})"


def _amount_from_double(column: str) -> str:
    """Cast a double to decimal. Whole cents, the common case, skip Spark's string conversion."""
    cents = f"rint({column} * 100)"
    is_whole_cents = f"abs({column}) < 1e9 AND {cents} / 100 = {column}"
    exact_amount = f"cast(bigint({cents}) * 0.01 AS {AMOUNT})"
    return f"if({is_whole_cents}, {exact_amount}, try_cast({column} AS {AMOUNT}))"


def read_source(
    spark: SparkSession, location: str, table_name: str = "lineitem"
) -> DataFrame:
    """Read one table and conform it to its declared schema.

    Doubles are cast to decimals (null on overflow) and timestamps to dates. Missing optional
    columns become typed nulls and undeclared columns are dropped. ``table_name`` is the table's
    name at ``location``, with or without the extract prefix.
    """
    prefix = EXTRACT_PREFIX if table_name.startswith(EXTRACT_PREFIX) else ""
    return SourceReader(spark, location, prefix).read(
        SOURCES[table_name.removeprefix(prefix)]
    )

"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before writing the new, so a failed job loses both.
Here each write goes to a new folder and becomes visible only once its commit record is added.
The record lists folders by partition, so an update rewrites only the affected partitions.
Committed files are never modified or deleted, so concurrent readers are unaffected.

Data is stored in ``<table>/<load>/write_id=<id>[/<label>=<value>]``. A load is a full overwrite
plus its subsequent incremental writes, which all share the same schema and partitioning.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.storage.catalog import (
    CatalogSchema,
    RelationDescription,
    parquet_relation,
    quoted,
)
from starmart.storage.files import Folder, OwnedFolder
from starmart.storage.records import RecordLog

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Name of the single partition of an unpartitioned table.
WHOLE_TABLE = "all"

TARGET_FILE_BYTES = 128 << 20

# Maximum folders per partition, enforced on append to keep commit records and views small.
MAX_FOLDERS = 16


class MissingTableError(LookupError):
    """Raised when a table has never been published or has been dropped."""


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table into ``label=value`` folders using a SQL expression on one column.

    The expression must return low-cardinality dates or integers, such as months or bucket IDs.
    Rows in each file are sorted by ``sorted_by`` so min/max statistics enable data skipping.
    """

    label: str
    column: str
    expression: str
    sorted_by: str | None = field(default=None, compare=False)

    def values_in(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``, formatted as in folder names."""
        values_df = rows.selectExpr(f"{self.expression} AS value").distinct()
        return {
            row[0] or NULL_PARTITION
            for row in values_df.selectExpr("string(value)").collect()
        }


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``folders`` maps each partition to paths relative to ``load``."""

    number: int
    load: str
    columns: dict[str, str]
    partitioning: Partitioning | None
    folders: dict[str, list[str]]
    properties: dict
    description: RelationDescription | None = None

    @classmethod
    def from_record(cls, record: dict) -> "Version":
        """Deserialize a version from its commit record."""
        types = {"partitioning": Partitioning, "description": RelationDescription}
        parsed = {
            name: type_(**record[name])
            for name, type_ in types.items()
            if record.get(name)
        }
        return cls(**{**record, **parsed})

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the folders of the given partitions, or of all partitions by default."""
        selected = self.folders if partitions is None else sorted(partitions)
        return [
            folder
            for partition in selected
            for folder in self.folders.get(partition, [])
        ]


class Table:
    """A versioned table, queryable in SQL as ``catalog_name``. Supports one writer at a time.

    ``properties`` are JSON values committed atomically with the data, such as a
    high-water mark or a stream's last batch ID.
    """

    def __init__(self, folder: Folder, schema: CatalogSchema, name: str):
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self.catalog_name = f"{schema.name}.{name}"
        self._schema = schema
        self._log = RecordLog(folder / "_versions")

    def exists(self) -> bool:
        """Return whether the table has a current version."""
        return self._current_record() is not None

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        record = self._current_record() if number is None else self._log.get(number)
        if record is None:
            raise MissingTableError(f"{self.catalog_name} has not been published")
        return Version.from_record(record)

    def properties(self) -> dict:
        """Return the current properties, or an empty dict if the table is unpublished."""
        record = self._current_record()
        return record["properties"] if record else {}

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        version = version or self.version()
        load_path = f"{self.folder.path}/{version.load}"
        paths = [f"{load_path}/{folder}" for folder in version.folders_of(partitions)]
        if not paths:
            return self.spark.sql(_empty_relation_sql(version.columns))
        schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in version.columns.items()
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def read_between(self, first: object, last: object) -> DataFrame:
        """Read rows whose partitioning column is in an inclusive range, with partition pruning.

        The partition expression must be order-preserving, as with date periods or key ranges.
        """
        version = self.version()
        spec = version.partitioning
        if spec is None:
            raise ValueError(f"{self.catalog_name} is not partitioned")
        endpoints_df = self.spark.range(1).select(
            F.explode(F.lit([first, last])).alias(spec.column)
        )
        bounds_df = endpoints_df.agg(
            *(agg_fn(F.expr(spec.expression)) for agg_fn in (F.min, F.max))
        )
        partitions = F.lit([name for name in version.folders if name != NULL_PARTITION])
        overlapping = F.filter(
            partitions, lambda name: name.between(bounds_df[0], bounds_df[1])
        )
        pruned_df = self.read(bounds_df.select(overlapping).first()[0], version)
        return pruned_df.where(F.col(spec.column).between(first, last))

    def file_sizes(self, version: Version | None = None) -> dict[str, list[int]]:
        """Return the data file sizes in bytes, grouped by partition."""
        version = version or self.version()
        return {
            partition: [
                size for folder in folders for size in self._sizes_in(version, folder)
            ]
            for partition, folders in version.folders.items()
        }

    def replace(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        properties: Mapping | None = None,
        approve: Callable[[DataFrame], object] | None = None,
        description: RelationDescription | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return the committed data.

        ``approve`` validates the written data before the commit and can raise to abort it.
        ``gather`` rebalances by partition to avoid small files. Without it, each task writes one
        file per table partition it holds, which suits large inputs that were just shuffled.
        """
        number = self._log.last_number()
        load = f"load-{uuid4().hex[:16]}"
        empty_base = Version(
            number, load, dict(rows.dtypes), partitioning, {}, {}, description
        )
        return self.amend(
            empty_base, rows, properties=properties, approve=approve, gather=gather
        )

    def append(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        properties: Mapping | None = None,
    ) -> DataFrame:
        """Append rows, creating the table with ``partitioning`` if it does not exist."""
        if not self.exists():
            return self.replace(rows, partitioning, properties)
        return self.amend(self._with_room(self.version()), rows, properties=properties)

    def amend(
        self,
        base: Version,
        rows: DataFrame,
        replacing: Collection[str] = (),
        properties: Mapping | None = None,
        approve: Callable[[DataFrame], object] | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Commit a version on top of ``base`` that drops the ``replacing`` partitions and adds rows.

        Raises ``FileExistsError`` if another writer has committed since ``base``.
        """
        rows = (
            _rebalance_for_write(rows, base)
            if gather
            else _with_partition_label(rows, base)
        )
        return self._commit(
            base, rows, base.folders_of(replacing), "", properties, approve
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions that have more files than the target file size requires.

        The data is unchanged, and readers see either the old files or the new ones. Partitions
        already compacted to this target size and not modified since are skipped.
        """
        base = self.version()
        tag = f"c{target_file_bytes}"
        target_counts = {}
        for partition, sizes in self.file_sizes(base).items():
            target_count = max(-(-sum(sizes) // target_file_bytes), 1)
            first_folder, *other_folders = base.folders[partition]
            if len(sizes) > target_count and (
                other_folders or f"{tag}-" not in first_folder
            ):
                target_counts[partition] = target_count
        if target_counts:
            compacted_df = _repartition_into_files(
                self.read(target_counts, base), base, target_counts
            )
            self._commit(base, compacted_df, base.folders_of(target_counts), tag)

    def drop(self) -> None:
        """Drop the table. Its files are retained and reported by ``unused_folders``."""
        self._log.add({"number": self._log.last_number() + 1, "dropped": True})
        self._schema.drop_view(self.name)

    def unused_folders(self, keep: Collection[int] = ()) -> list[str]:
        """List folders not referenced by the current version or any version in ``keep``.

        These hold older versions and orphan files from killed jobs. Deletion is left to the
        storage owner, who knows how long active readers and writers may still need them.
        """
        versions = [self.version(number) for number in keep]
        versions += [self.version()] if self.exists() else []
        referenced = {
            (v.load, folder.split("/")[0])
            for v in versions
            for folder in v.folders_of()
        }
        return [
            f"{self.folder.path}/{load}/{write_folder}"
            for load in self.folder.names()
            if load.startswith("load-")
            for write_folder in (self.folder / load).names()
            if (load, write_folder) not in referenced
        ]

    def register(self, version: Version | None = None) -> None:
        """Point the table's catalog view at the given version, or the current one by default."""
        version = version or self.version()
        self._schema.define_view(
            self.name, _version_sql(self.folder, version), version.description
        )

    def _current_record(self) -> dict | None:
        record = self._log.latest()
        return None if record is None or record.get("dropped") else record

    def _sizes_in(self, version: Version, folder: str) -> Collection[int]:
        return (self.folder / f"{version.load}/{folder}").file_sizes().values()

    def _with_room(self, base: Version) -> Version:
        """Compact the smallest folders of each partition that has reached ``MAX_FOLDERS``.

        Beyond the smaller half, a folder is included only if the merge at least doubles its size.
        This limits write amplification: a row is rewritten a few times, not on every compaction.
        """
        folders_to_merge = []
        for folders in base.folders.values():
            if len(folders) >= MAX_FOLDERS:
                sizes, names = zip(
                    *sorted((sum(self._sizes_in(base, f)), f) for f in folders)
                )
                merge_count = len(folders) - MAX_FOLDERS // 2
                while merge_count < len(folders) and sizes[merge_count] <= sum(
                    sizes[:merge_count]
                ):
                    merge_count += 1
                folders_to_merge += names[:merge_count]
        if not folders_to_merge:
            return base
        merged_df = self.read(
            version=replace(base, folders={WHOLE_TABLE: folders_to_merge})
        )
        self._commit(
            base,
            _rebalance_for_write(merged_df.hint("rebalance"), base),
            folders_to_merge,
        )
        return self.version(base.number + 1)

    def _commit(
        self,
        base: Version,
        rows: DataFrame,
        replaced_folders: Collection[str],
        tag: str = "",
        properties: Mapping | None = None,
        approve: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Write the prepared rows and commit them in place of ``replaced_folders``."""
        target = OwnedFolder(
            self.folder / base.load, f"write_id=v{base.number + 1}{tag}"
        )
        try:
            replaced_folders, folders = set(replaced_folders), {}
            base_folders = [
                (key, name) for key, names in base.folders.items() for name in names
            ]
            for partition, folder in [
                *base_folders,
                *_write(rows, base, target).items(),
            ]:
                if folder not in replaced_folders:
                    folders.setdefault(partition, []).append(folder)
            merged_props = {**base.properties, **(properties or {})}
            version = replace(
                base, number=base.number + 1, folders=folders, properties=merged_props
            )
            snapshot_df = self.read(version=version)
            if approve:
                approve(snapshot_df)
        except BaseException:
            target.discard()
            raise
        self._log.add(asdict(version))
        self.register(version)
        return snapshot_df


def _with_partition_label(rows: DataFrame, layout: Version) -> DataFrame:
    """Cast rows to the table schema and add the partition column if the table is partitioned."""
    rows = rows.selectExpr(
        *(
            f"cast({quoted(c)} AS {dtype}) AS {quoted(c)}"
            for c, dtype in layout.columns.items()
        )
    )
    spec = layout.partitioning
    return rows.withColumn(spec.label, F.expr(spec.expression)) if spec else rows


def _rebalance_for_write(rows: DataFrame, layout: Version) -> DataFrame:
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    df = _with_partition_label(rows, layout)
    spec = layout.partitioning
    return df.hint("rebalance", spec.label) if spec else df


def _repartition_into_files(
    rows: DataFrame, layout: Version, files: Mapping[str, int]
) -> DataFrame:
    """Hash-distribute each table partition across exactly the number of tasks given in ``files``."""
    spec = layout.partitioning
    partition = (
        F.ifnull(F.col(spec.label).cast("string"), F.lit(NULL_PARTITION))
        if spec
        else WHOLE_TABLE
    )
    *offsets, num_tasks = accumulate(files.values(), initial=0)
    offset, num_files = (
        F.map_from_arrays(F.lit(list(files)), F.lit(values))[partition]
        for values in (offsets, list(files.values()))
    )
    task_id = offset + F.pmod(F.hash(*map(quoted, layout.columns)), num_files)
    return _with_partition_label(rows, layout).repartitionById(num_tasks, task_id)


def _write(rows: DataFrame, layout: Version, target: OwnedFolder) -> dict[str, str]:
    """Write rows that already have any partition column; return the output folders by partition."""
    if layout.partitioning is None:
        _create_writer(rows).parquet(target.path)
        return {WHOLE_TABLE: target.name}
    partition_col = layout.partitioning.label
    sort_col = layout.partitioning.sorted_by
    sorted_df = rows.sortWithinPartitions(partition_col, sort_col) if sort_col else rows
    _create_writer(sorted_df).partitionBy(partition_col).parquet(target.path)
    folders = (name for name in target.names() if name.startswith(f"{partition_col}="))
    return {
        name.removeprefix(f"{partition_col}="): f"{target.name}/{name}"
        for name in folders
    }


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a zstd writer with dictionary encoding disabled for high-precision decimals.

    These columns hold products and sums, whose cardinality is too high to benefit from it.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{column.name}": "false"
        for column in rows.schema
        if isinstance(column.dataType, DecimalType) and column.dataType.precision > 18
    }
    return rows.write.options(compression="zstd", **encoding_options)


def _version_sql(table_folder: Folder, version: Version) -> str:
    """Build the query for a version, using partition pruning to skip other folders in its load."""
    if not version.folders:
        return _empty_relation_sql(version.columns)
    folder_expr = "'write_id=' || write_id"
    if version.partitioning:
        partition_col = version.partitioning.label
        folder_expr += f" || '/{partition_col}=' || coalesce(string({partition_col}), '{NULL_PARTITION}')"
    return f"""
        SELECT {", ".join(map(quoted, version.columns))}
        FROM {parquet_relation(f"{table_folder.path}/{version.load}")}
        WHERE {folder_expr} IN ({", ".join(map(repr, version.folders_of()))})"""


def _empty_relation_sql(columns: Mapping[str, str]) -> str:
    nulls = ", ".join(
        f"cast(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in columns.items()
    )
    return f"SELECT {nulls} WHERE false"

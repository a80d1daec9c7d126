"""CSV export of orders for consumers outside the mart.

The dialect is RFC 4180 in UTF-8, with a header and LF record separators. An empty field is null
and ``""`` is an empty string, so no string has to be reserved as a null marker.

Consumers must not read the destination recursively, because earlier exports are retained for
active readers. The current export's manifest is the last ``.json`` file, sorted by name, in
``<destination>/_exports``. Its ``files`` field lists the CSV paths relative to the destination.
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.reader import SourceReader
from starmart.sources.schemas import ORDERS
from starmart.storage.files import Folder, OwnedFolder
from starmart.storage.namespace import Namespace
from starmart.storage.records import RecordLog

UNDATED = "undated"
EXPORT_FOLDER = "orders_csv"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_ORDERS_PER_FILE = 1_000_000


def write_export(orders: DataFrame, destination: str) -> str:
    """Write staged orders as CSV partitioned by ``order_year`` and return the export path.

    The manifest is committed last, so a new export replaces the previous one atomically and a
    failed export leaves it in place.
    """
    root = Folder(orders.sparkSession, destination)
    manifest_log = RecordLog(root / "_exports")
    version = manifest_log.last_number() + 1
    target = OwnedFolder(root, f"export{version}")
    year = F.coalesce(F.year("order_date").cast("string"), F.lit(UNDATED))
    rebalanced = orders.withColumn("order_year", year).hint("rebalance", "order_year")
    writer = rebalanced.write.partitionBy("order_year").option(
        "maxRecordsPerFile", _ORDERS_PER_FILE
    )
    try:
        writer.options(**_CSV_OPTIONS).csv(target.path)
    except BaseException:
        target.discard()
        raise
    partitions = [name for name in target.names() if name.startswith("order_year=")]
    files = [
        f"{target.name}/{p}/{name}"
        for p in partitions
        for name in sorted((target / p).file_sizes())
    ]
    manifest_log.add(
        {
            "number": version,
            "folder": target.name,
            "schema": ORDERS.staged_schema,
            "files": files,
        }
    )
    return target.path


def list_superseded_exports(spark: SparkSession, destination: str) -> list[str]:
    """List the paths of superseded and incomplete exports, which their owner may delete."""
    root = Folder(spark, destination)
    current_folder = (RecordLog(root / "_exports").latest() or {}).get("folder")
    export_folders = (
        name for name in root.names() if re.fullmatch(r"export\d+-\w{16}", name)
    )
    return [f"{root.path}/{name}" for name in export_folders if name != current_folder]


def read_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the current export with the declared schema plus the ``order_year`` partition column."""
    root = Folder(spark, destination)
    manifest = RecordLog(root / "_exports").latest()
    if manifest is None:
        raise FileNotFoundError(f"{destination} holds no finished export")
    # Spark reads an unquoted empty field as null, and by default "" as well. A nullValue that
    # never occurs in the data preserves "" as an empty string.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
    schema = f"{ORDERS.staged_schema}, order_year string"
    orders = reader.schema(schema).csv(f"{root.path}/{manifest['folder']}")
    return orders.withColumn("order_year", F.col("order_year").try_cast("int"))


def export_orders_csv(
    spark: SparkSession,
    location: str,
    namespace: Namespace | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Export the staged orders as CSV partitioned by year, then read back and return the export.

    ``destination`` defaults to the namespace's ``orders_csv`` folder.
    """
    namespace = namespace or Namespace.scratch(spark)
    destination = destination or (namespace.folder / EXPORT_FOLDER).path
    write_export(SourceReader(spark, location).staged(ORDERS), destination)
    return read_export(spark, destination)

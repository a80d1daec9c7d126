"""Release tracking. A release pins the table versions of a build that passed all its checks."""

from datetime import datetime

from pyspark.sql import DataFrame

from starmart.models.definitions import TABLES
from starmart.storage.namespace import Namespace

_RELEASE_LOG_NAME = "releases"


def record_release(namespace: Namespace, run_time: datetime) -> None:
    """Record the current mart table versions as a new release."""
    release_log = namespace.log(_RELEASE_LOG_NAME)
    release_log.add(
        {
            "number": release_log.last_number() + 1,
            "run_time": run_time.isoformat(),
            "versions": {
                name: namespace.table(name).version().number for name in TABLES
            },
        }
    )


def get_released_versions(namespace: Namespace) -> dict[str, int]:
    """Return each table's version in the latest release, or an empty dict if there is none."""
    latest_release = namespace.log(_RELEASE_LOG_NAME).latest()
    return latest_release["versions"] if latest_release else {}


def read_current_tables(namespace: Namespace) -> dict[str, DataFrame]:
    """Read the latest version of each existing mart table, including all merges and backfills."""
    tables = [table for table in map(namespace.table, TABLES) if table.exists()]
    return {table.name: table.read() for table in tables}


def read_base_tables(namespace: Namespace) -> dict[str, DataFrame]:
    """Read the mart tables that downstream builds can depend on.

    Tables are read as of the latest release, which isolates readers from later partial builds.
    Falls back to the current tables if there is no release, e.g. when builds skipped their checks.
    """
    versions = get_released_versions(namespace)
    if not versions:
        return read_current_tables(namespace)
    tables = map(namespace.table, versions)
    return {
        table.name: table.read(version=table.version(versions[table.name]))
        for table in tables
    }

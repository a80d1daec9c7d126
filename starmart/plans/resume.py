"""Resumable builds that skip completed tables on restart."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import total
from starmart.functions.frames import union_all
from starmart.models.definitions import MODELS, TABLES, with_descendants
from starmart.models.star_schema import StarSchema
from starmart.plans.build import Build, run_in_dependency_order
from starmart.storage.namespace import Namespace


def attempt_build(star: StarSchema, namespace: Namespace, build_id: str) -> list[str]:
    """Start or resume ``build_id`` without checks and return the tables written by this attempt.

    All state needed to resume is persisted. Each table commits its build ID atomically with its
    rows, so it is either complete or uncommitted, and partial writes are never visible.
    Every attempt reuses the run time of the first.
    """
    missing = (
        t for t in TABLES if namespace.table(t).properties().get("build_id") != build_id
    )
    pending = with_descendants(missing)
    if not pending:
        return []
    attempt_log = namespace.log(f"build_{build_id}")
    attempt = attempt_log.last_number() + 1
    run_time = (
        datetime.fromisoformat(attempt_log.get(1)["run_time"])
        if attempt > 1
        else star.run_time
    )
    attempt_log.add(
        {"number": attempt, "run_time": run_time.isoformat(), "tables": pending}
    )

    build = Build(star.at(run_time), namespace)
    build.reuse(name for name in TABLES if name not in pending)
    views = [name for name in MODELS if name not in TABLES]
    properties = {"build_id": build_id, "attempt": attempt}
    run_in_dependency_order(
        namespace.spark,
        views + pending,
        lambda name, _: build.publish(name, properties),
    )
    return pending


def get_build_progress(namespace: Namespace) -> DataFrame:
    """Return the attempt number, row count and net revenue for each table of a completed build."""

    def summarize_table(name: str) -> DataFrame:
        table = namespace.table(name)
        df = table.read()
        revenue = F.col("net_revenue") if "net_revenue" in df.columns else F.lit(None)
        return df.agg(
            F.lit(name).alias("model"),
            F.lit(table.properties()["attempt"]).alias("attempt"),
            F.count("*").alias("row_count"),
            total(revenue).alias("net_revenue"),
        )

    return union_all(map(summarize_table, TABLES))

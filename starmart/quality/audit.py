"""Evaluate declared checks, either for one model during a build or for all models as a report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import union_all
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import COPIES, with_copies
from starmart.quality.checks import null_rows, repeated_values
from starmart.quality.declared import MODEL_CHECKS, Check
from starmart.sources.schemas import EXTRACT_SOURCES
from starmart.storage.namespace import Namespace

_VIOLATION_FINDERS = {"not_null": null_rows, "unique": repeated_values}


@dataclass(frozen=True)
class AuditResult:
    """A DataFrame's row count and the number of violations per check."""

    row_count: int
    failures: Mapping[Check, int]

    @property
    def failed_checks(self) -> list[Check]:
        """The checks with at least one violation."""
        return [check for check, count in self.failures.items() if count]

    def __str__(self) -> str:
        messages = (
            f"{check} has {self.failures[check]} violations"
            for check in self.failed_checks
        )
        return "; ".join(messages) or "all checks passed"


class FailedChecksError(Exception):
    """Raised when data is rejected because it failed a check."""

    def __init__(self, result: AuditResult):
        super().__init__(str(result))
        self.audit = result


def violations(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows or values that violate a declared check."""
    return _VIOLATION_FINDERS[check.name](df, check.column)


def audit(df: DataFrame, checks: Sequence[Check]) -> AuditResult:
    """Count a DataFrame's rows and check violations in a single pass.

    If a ``copies`` column is present, each row is weighted by its value.
    """
    row_count, failures = _count_check_failures(df, checks).first()
    return AuditResult(row_count, dict(zip(checks, failures)))


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> AuditResult:
    """Audit a DataFrame and raise ``FailedChecksError`` if any check fails."""
    result = audit(df, checks)
    if result.failed_checks:
        raise FailedChecksError(result)
    return result


def record_audit(namespace: Namespace, model: str, result: AuditResult) -> None:
    """Persist the audit result of a model that was published regardless of check failures."""
    log = namespace.log(f"audits_{model}")
    failures = [
        [check.name, check.column, count] for check, count in result.failures.items()
    ]
    log.add(
        {
            "number": log.last_number() + 1,
            "rows": result.row_count,
            "failures": failures,
        }
    )


def get_last_audit(namespace: Namespace, model: str) -> AuditResult | None:
    """Return the audit result from the latest single-model job for this model, if any."""
    record = namespace.log(f"audits_{model}").latest()
    if record is None:
        return None
    return AuditResult(
        record["rows"], {Check(*check): count for *check, count in record["failures"]}
    )


def _count_check_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row with ``row_count`` and ``failures``. Supports at most one unique column."""
    unique_columns = {check.column for check in checks if check.name == "unique"}
    if len(unique_columns) > 1:
        raise ValueError(f"A model has one unique column, not {sorted(unique_columns)}")
    null_counts = [
        f"sum(if({check.column} IS NULL, {COPIES}, 0)) AS nulls_{index}"
        for index, check in enumerate(checks)
    ]
    groups = (
        with_copies(df)
        .groupBy(*unique_columns)
        .agg(*map(F.expr, [f"sum({COPIES}) AS n", *null_counts]))
    )
    failure_exprs = (
        (
            f"count_if(n > 1 AND {check.column} IS NOT NULL)"
            if check.name == "unique"
            else f"coalesce(sum(nulls_{index}), 0)"
        )
        for index, check in enumerate(checks)
    )
    return groups.selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        f"array({', '.join(failure_exprs)}) AS failures",
    )


def check_models(star: StarSchema) -> DataFrame:
    """Return one row per declared check, using a single aggregation per model."""

    def check_model(model: str, checks: Sequence[Check]) -> DataFrame:
        stack_args = ", ".join(
            f"'{model}', '{check.column}', '{check.name}', failures[{index}]"
            for index, check in enumerate(checks)
        )
        stack_expr = f"stack({len(checks)}, {stack_args}) AS (model, column_name, check_name, failures)"
        return _count_check_failures(star.weighted_keys(model), checks).selectExpr(
            stack_expr
        )

    star.sources.open(EXTRACT_SOURCES)
    report = union_all(
        check_model(model, checks) for model, checks in MODEL_CHECKS.items()
    )
    return report.withColumn("passed", F.col("failures") == 0)


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in a ``check_models`` or ``quality_report`` result passed."""
    return report.where("NOT passed").isEmpty()


def quality_report(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Evaluate the key checks of all three layers against the sources, without writing anything.

    ``failures`` counts rows for ``not_null`` and duplicate values for ``unique``. Use
    ``all_passed`` to reduce the report to a single boolean.
    """
    return check_models(StarSchema(spark, location, marts=marts))

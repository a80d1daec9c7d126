"""Audit the models published in a namespace without recomputing any tables."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starmart.functions.frames import create_literal_df
from starmart.functions.threads import parallel_map
from starmart.quality.audit import audit
from starmart.quality.declared import MODEL_CHECKS
from starmart.storage.namespace import Namespace

_SCHEMA = """
    model string, column_name string, check_name string, row_count bigint, failures bigint,
    status string"""


def audit_namespace(namespace: Namespace) -> tuple[DataFrame, bool]:
    """Run all declared checks on the namespace's existing views and tables.

    Returns a report with one row per check (``status`` is ``passed``, ``failed`` or ``missing``)
    and whether all checks passed. A model is missing if it was never published, was dropped or its
    data directories no longer exist. Failed or missing models do not stop the remaining checks,
    and no model is modified.
    """
    tables = namespace.table_names()
    views = namespace.view_names()
    for name in [*tables, *views]:
        with suppress(AnalysisException):
            namespace.register(name)

    def audit_model(model: str) -> list[tuple]:
        checks, df = MODEL_CHECKS[model], None
        with suppress(AnalysisException):
            if model in tables:
                df = namespace.table(model).read()
            elif model in views:
                df = namespace.read(model)
        if df is None:
            return [
                (model, check.column, check.name, None, None, "missing")
                for check in checks
            ]
        result = audit(df, checks)
        return [
            (
                model,
                check.column,
                check.name,
                result.row_count,
                n,
                "failed" if n else "passed",
            )
            for check, n in result.failures.items()
        ]

    report = [
        row
        for rows in parallel_map(namespace.spark, audit_model, MODEL_CHECKS)
        for row in rows
    ]
    all_passed = all(status == "passed" for *_, status in report)
    return create_literal_df(namespace.spark, report, _SCHEMA), all_passed

"""Trial builds of a branch, split into run and test tasks that an orchestrator can call."""

import logging
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.frames import create_literal_df
from starmart.models.definitions import MODELS
from starmart.models.star_schema import StarSchema
from starmart.plans.build import Build, run_in_dependency_order
from starmart.quality.audit import audit
from starmart.quality.declared import MODEL_CHECKS
from starmart.storage.namespace import Environment

SUCCESS = "success"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"
TASK_LOG_TABLE = "task_log"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaskResult:
    """A task's state, with the row count for a run task or the violation count for a test task."""

    task: str
    state: str
    row_count: int | None = None
    failures: int | None = None


def get_branch_namespace(branch: str) -> str:
    """Name a branch's namespace after its ticket: ``ops-417-add-freight`` gives ``OPS_417``.

    All pushes for a ticket so share one namespace and overwrite it in place.
    """
    ticket = "-".join(branch.split("-")[:2])
    tokens = re.findall("[A-Za-z0-9]+", ticket)
    if not tokens:
        raise ValueError(f"No namespace can be named after the branch {branch!r}")
    return "_".join(tokens).upper()


def get_model_tasks(model: str) -> list[str]:
    """Return a model's run task, followed by its test task if it has checks."""
    return (
        [f"{model}.run", f"{model}.test"] if model in MODEL_CHECKS else [f"{model}.run"]
    )


def get_task_dependencies() -> dict[str, list[str]]:
    """Map each task to the upstream tasks that must succeed first, for an orchestrator's DAG."""
    dependencies = {}
    for name, model in MODELS.items():
        run, *tests = get_model_tasks(name)
        dependencies[run] = [
            task for parent in model.parents for task in get_model_tasks(parent)
        ]
        dependencies.update({test: [run] for test in tests})
    return dependencies


def run_task(build: Build, task: str) -> TaskResult:
    """Run a single task in isolation, using only the sources and the tables in the namespace."""
    if task not in get_task_dependencies():
        raise ValueError(f"Unknown task: {task}")
    name, action = task.split(".")
    if action == "run":
        build.reuse(MODELS[name].parents)
        build.publish(name)
        return TaskResult(
            task, SUCCESS, audit(build.star.weighted_keys(name), ()).row_count
        )
    build.reuse([name])
    failures = sum(
        audit(build.star.weighted_keys(name), MODEL_CHECKS[name]).failures.values()
    )
    return TaskResult(task, FAILED if failures else SUCCESS, failures=failures)


def run_all_tasks(build: Build) -> list[TaskResult]:
    """Run every task whose upstream tasks have succeeded."""

    def try_run_task(task: str, upstream_results: list[TaskResult]) -> TaskResult:
        if any(result.state != SUCCESS for result in upstream_results):
            return TaskResult(task, UPSTREAM_FAILED)
        try:
            return run_task(build, task)
        except Exception:
            _log.exception("Task %s failed", task)
            return TaskResult(task, FAILED)

    def run_model_tasks(
        name: str, parent_results: list[list[TaskResult]]
    ) -> list[TaskResult]:
        run, *tests = get_model_tasks(name)
        run_result = try_run_task(
            run, [result for results in parent_results for result in results]
        )
        return [run_result, *(try_run_task(test, [run_result]) for test in tests)]

    results_by_model = run_in_dependency_order(
        build.star.spark, MODELS, run_model_tasks
    )
    return [result for results in results_by_model.values() for result in results]


def build_branch(star: StarSchema, environment: Environment, branch: str) -> DataFrame:
    """Run all tasks in the branch's namespace, write the task log there and return it."""
    namespace = environment.namespace(get_branch_namespace(branch))
    results = run_all_tasks(Build(star, namespace))
    task_log = create_literal_df(
        star.spark,
        [(r.task, namespace.name, r.state, r.row_count, r.failures) for r in results],
        "task string, namespace string, state string, row_count bigint, failures bigint",
    )
    return namespace.table(TASK_LOG_TABLE).replace(task_log.coalesce(1))


def stage_build_tasks(
    spark: SparkSession,
    location: str,
    environment: Environment | None = None,
    branch: str = "ops-417-add-freight",
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a branch task by task in a dedicated namespace, and return the task log."""
    namespace = environment and environment.namespace(get_branch_namespace(branch))
    star = StarSchema.for_build(spark, location, namespace, run_time)
    return build_branch(star, environment or Environment.scratch(spark), branch)

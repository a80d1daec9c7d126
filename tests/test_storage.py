from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from starmart import Environment
from starmart.operators.merge import Upsert
from starmart.storage.records import RecordLog
from starmart.storage.scratch import materialize, get_shared_root
from starmart.storage.table import NULL_PARTITION, MissingTableError, Partitioning
from tests.comparison import as_tuples

ID_RANGE_PARTITIONING = Partitioning("tens", "id", "id div 10")
DAILY_PARTITIONING = Partitioning("on_day", "day", "day")


def create_id_df(spark, *ids):
    return spark.sql(
        f"SELECT explode(cast(array({', '.join(map(str, ids))}) AS array<bigint>)) id"
    )


def ids(df):
    return [row[0] for row in as_tuples(df)]


def test_replace_updates_catalog_without_affecting_existing_readers(spark, namespace):
    table = namespace.table("t")
    before = table.replace(create_id_df(spark, 1, 2))
    table.replace(create_id_df(spark, 3).selectExpr("id", "'new' AS added"))
    assert as_tuples(spark.sql(f"SELECT * FROM {namespace.schema}.t")) == [(3, "new")]
    assert ids(before) == ids(table.read(version=table.version(1))) == [1, 2]


def test_failed_write_keeps_current_version_and_leaves_no_orphan_files(
    spark, namespace
):
    table = namespace.table("t")
    table.replace(create_id_df(spark, 1))
    single_partition_df = spark.range(100, numPartitions=1)
    with pytest.raises(SparkRuntimeException, match="broken"):
        table.replace(
            single_partition_df.selectExpr(
                "if(id = 99, raise_error('broken'), id) AS id"
            )
        )
    assert ids(namespace.read("t")) == [1]
    assert table.unused_folders() == []


def test_rows_are_not_visible_until_validated(spark, namespace):
    table = namespace.table("t")
    table.replace(create_id_df(spark, 1))

    def fail_validation(uncommitted_df):
        assert (ids(uncommitted_df), ids(namespace.read("t"))) == ([2], [1])
        raise ValueError("rejected")

    with pytest.raises(ValueError, match="rejected"):
        table.replace(create_id_df(spark, 2), approve=fail_validation)
    assert ids(table.read()) == [1]


def test_concurrent_commit_on_stale_version_fails(spark, namespace):
    table = namespace.table("t")
    table.replace(create_id_df(spark, 1))
    stale_version = table.version()
    table.append(create_id_df(spark, 2))
    with pytest.raises(FileExistsError):
        table.amend(stale_version, create_id_df(spark, 3))
    assert ids(table.read()) == [1, 2]


def test_upsert_rewrites_only_affected_partitions(spark, namespace):
    table = namespace.table("t")
    table.replace(create_id_df(spark, 1, 1, 2, 11, 21, "NULL"), ID_RANGE_PARTITIONING)
    before = table.version().folders
    merged = Upsert(table, create_id_df(spark, 1, 21, 31)).commit(
        create_id_df(spark, 1, 31)
    )
    after = table.version().folders
    assert ids(merged) == ids(namespace.read("t")) == [None, 1, 2, 11, 31]
    assert {key for key in after if after[key] == before.get(key)} == {
        "1",
        NULL_PARTITION,
    }


def test_upsert_can_move_row_between_partitions(spark, namespace):
    table = namespace.table("t")
    table.replace(
        create_id_df(spark, 1, 2).selectExpr("id", "DATE '2024-01-01' AS day"),
        DAILY_PARTITIONING,
    )
    updates = create_id_df(spark, 1).selectExpr("id", "DATE '2024-02-02' AS day")
    merged = Upsert(table, updates.select("id")).commit(updates)
    assert as_tuples(merged) == [(1, date(2024, 2, 2)), (2, date(2024, 1, 1))]


def test_empty_partitioned_table_preserves_schema(spark, namespace):
    namespace.table("t").replace(create_id_df(spark), ID_RANGE_PARTITIONING)
    assert (namespace.read("t").dtypes, ids(namespace.read("t"))) == (
        [("id", "bigint")],
        [],
    )


def test_table_with_only_null_partition_is_readable_by_name(spark, namespace):
    namespace.table("t").replace(create_id_df(spark, "NULL"), ID_RANGE_PARTITIONING)
    assert ids(namespace.read("t")) == [None]


def test_compaction_preserves_rows_and_properties_without_deleting_files(
    spark, namespace
):
    table = namespace.table("t")
    for batch in range(3):
        table.append(
            create_id_df(spark, batch), ID_RANGE_PARTITIONING, {"batch": batch}
        )
    table.compact()
    assert (ids(table.read()), table.properties()) == ([0, 1, 2], {"batch": 2})
    assert len(table.version().folders["0"]) == 1
    unused = table.unused_folders()
    assert len(unused) == 3 and all(
        Path(path.removeprefix("file:")).exists() for path in unused
    )
    assert len(table.unused_folders(keep=[1])) == 2


def test_table_can_be_reregistered_after_schema_is_dropped(spark, environment):
    environment.namespace("one").table("t").replace(create_id_df(spark, 1))
    spark.sql(f"DROP SCHEMA {environment.name}_one CASCADE")
    reopened_namespace = environment.namespace("ONE")
    assert reopened_namespace.table_names() == ["t"]
    reopened_namespace.table("t").register()
    assert ids(reopened_namespace.read("t")) == [1]
    with pytest.raises(MissingTableError):
        environment.namespace("two").table("t").read()


@pytest.mark.parametrize("name", ["", "../up", "a b", "x; DROP SCHEMA y", "_versions"])
def test_unsafe_identifiers_are_rejected(spark, environment, tmp_path, name):
    for factory in (environment.namespace, environment.namespace("n").table):
        with pytest.raises(ValueError):
            factory(name)
    with pytest.raises(ValueError):
        Environment(spark, str(tmp_path), name)


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    namespace = Environment(
        spark, str(tmp_path / "the team's data"), "quoted"
    ).namespace("n")
    namespace.table("t").replace(create_id_df(spark, 1, 11), ID_RANGE_PARTITIONING)
    assert ids(namespace.read("t")) == [1, 11]


def test_materialize_writes_to_shared_root(spark):
    stored = materialize(create_id_df(spark, 1))
    assert ids(stored) == [1]
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in stored.inputFiles()
    )


def test_shared_root_uses_checkpoint_or_warehouse_dir_instead_of_local_disk():
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert get_shared_root(session) == "hdfs:///warehouse/scratch"
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_root(session) == "hdfs:///shared"


@pytest.mark.parametrize("records", [0, 1, 2, 3, 4, 5, 1023, 1024, 10_080])
def test_latest_record_lookup_uses_few_existence_checks(records):
    checked_names = []

    def fake_has(name):
        checked_names.append(name)
        return int(name.removesuffix(".json")) <= records

    assert RecordLog(SimpleNamespace(has=fake_has)).last_number() == records
    assert len(checked_names) <= 28


@pytest.mark.parametrize("partitioning", [None, ID_RANGE_PARTITIONING])
def test_append_respects_max_folders_per_partition(
    spark, namespace, monkeypatch, partitioning
):
    monkeypatch.setattr("starmart.storage.table.MAX_FOLDERS", 4)
    table = namespace.table("t")
    for batch in range(7):
        table.append(create_id_df(spark, batch), partitioning, {"batch": batch})
        assert len(table.version().folders_of()) <= 4
    assert (ids(namespace.read("t")), table.properties()) == (
        list(range(7)),
        {"batch": 6},
    )


def test_compaction_uses_target_file_size_and_is_idempotent(spark, namespace):
    table = namespace.table("t")
    for batch in range(4):
        table.append(
            create_id_df(spark, *range(10), "NULL", 10 + 10 * batch),
            ID_RANGE_PARTITIONING,
        )
    before = table.version()
    target_bytes = sum(table.file_sizes()["0"]) // 2 + 1
    table.compact(target_bytes)
    table.compact(target_bytes)
    after = table.version()
    assert (after.number, len(table.file_sizes()["0"])) == (before.number + 1, 2)
    assert {
        key for key in after.folders if after.folders[key] != before.folders[key]
    } == {
        "0",
        NULL_PARTITION,
    }
    assert ids(namespace.read("t")) == ids(table.read(version=before))


def test_read_between_prunes_partitions_outside_range(spark, namespace):
    table = namespace.table("t")
    table.replace(
        create_id_df(spark, 1, 21, 25, 95, 101, 111, "NULL"), ID_RANGE_PARTITIONING
    )
    result = table.read_between(22, 101)
    assert (ids(result), len(result.inputFiles())) == ([25, 95, 101], 3)
    table.replace(create_id_df(spark), ID_RANGE_PARTITIONING)
    assert ids(table.read_between(22, 101)) == []


def test_dropped_table_is_missing_until_republished(spark, namespace):
    table = namespace.table("t")
    table.replace(create_id_df(spark, 1))
    table.drop()
    assert namespace.table_names() == [] and len(table.unused_folders()) == 1
    assert not spark.catalog.tableExists(table.catalog_name)
    assert ids(table.append(create_id_df(spark, 2))) == [2]

"""Table writes are atomic, and sources are validated against their schemas on read."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.maintenance.corrections import delete_rows, update_rows
from starmart.operators.mutations import Selection
from starmart.session import shared_folder
from starmart.sources import store
from starmart.sources.reader import MissingColumnError, Sources
from starmart.sources.store import MissingTableError
from starmart.sources.warehouse import ZoneTransaction, Warehouse
from tests.support import build_arrow_table, assert_rows_equal, table

SCHEMA = "id int, day string, amount int"


@pytest.fixture
def stored(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir).zone("zone").table("things")


def test_staged_version_is_invisible_until_published(spark, stored):
    version = stored.stage(table(spark, SCHEMA, (1, "a", 1)))
    with pytest.raises(MissingTableError):
        stored.read()
    stored.publish(version)
    assert_rows_equal(stored.read(), [(1, "a", 1)])


def test_failed_write_preserves_table_and_high_water_mark(spark, stored):
    stored.replace(table(spark, SCHEMA, (1, "a", 1)), mark=1)
    with pytest.raises(Exception, match="broken row"):
        stored.replace(
            stored.read().withColumn("day", F.raise_error("broken row").cast("string")),
            mark=2,
        )
    assert_rows_equal(stored.read(), [(1, "a", 1)])
    assert stored.has_applied(1) and not stored.has_applied(2)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, stored):
    stored.replace(table(spark, SCHEMA, (1, "a", 1)))
    snapshot_df = stored.read()
    snapshot_dirs = stored.used_folders()
    stored.replace(snapshot_df.withColumn("amount", F.lit(2)))
    assert_rows_equal(snapshot_df, [(1, "a", 1)])
    assert_rows_equal(stored.read(), [(1, "a", 2)])
    assert stored.unused_folders() == snapshot_dirs


def test_conflicting_table_commit_is_rejected(spark, stored):
    stale_version = stored.stage(table(spark, SCHEMA, (1, "a", 1)))
    stored.replace(table(spark, SCHEMA, (2, "b", 2)))
    with pytest.raises(FileExistsError):
        stored.publish(stale_version)
    assert_rows_equal(stored.read(), [(2, "b", 2)])


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, stored):
    stored.append(table(spark, SCHEMA, (1, "a", 1)), mark=1)
    existing_files = set(stored.read().inputFiles())
    stored.append(table(spark, "amount smallint, day string, id int", (5, "a", 1)))
    assert_rows_equal(stored.read(), [(1, "a", 1), (1, "a", 5)])
    assert existing_files < set(stored.read().inputFiles()) and stored.mark() == 1
    for incompatible_schema in ("id int", "id int, day string, amount decimal(9,2)"):
        with pytest.raises(ValueError, match="cannot hold"):
            stored.append(table(spark, incompatible_schema))


def test_update_and_delete_rewrite_only_affected_partitions(spark, stored):
    stored.replace(
        table(spark, SCHEMA, (1, "007", 1), (2, "a=b/c", 1), (3, None, 1), (4, "z", 1)),
        "day",
        mark=7,
    )
    unaffected_files = {
        path for path in stored.read().inputFiles() if "day=007" in path
    }
    update_rows(stored, Selection(F.expr("id IN (2, 3)")), {"amount": 9})
    delete_rows(stored, Selection(F.expr("id = 4")))
    assert_rows_equal(stored.read(), [(1, "007", 1), (2, "a=b/c", 9), (3, None, 9)])
    assert (
        unaffected_files
        and unaffected_files < set(stored.read().inputFiles())
        and stored.mark() == 7
    )


def test_update_without_matching_rows_writes_nothing(spark, stored):
    stored.replace(table(spark, SCHEMA, (1, "a", 1)))
    update_rows(stored, Selection(F.expr("id = 2")), {"amount": 9})
    assert stored.current().number == 1 and not stored.unused_folders()


def test_compaction_rewrites_only_affected_partitions_when_key_changes_partition(
    spark, stored
):
    stored.upsert(
        table(spark, SCHEMA, (1, "a", 1), (2, "b", 1), (3, "b", 1)),
        ["id"],
        partition_by="upper(day)",
    )
    unaffected_dirs = stored.current().only({"A"}).folders
    stored.upsert(table(spark, SCHEMA, (2, "a", 5), (4, None, 1)), ["id"])
    assert unaffected_dirs and set(unaffected_dirs) < set(stored.compact().folders)
    assert_rows_equal(
        stored.read(), [(1, "a", 1), (2, "a", 5), (3, "b", 1), (4, None, 1)]
    )


def test_conflicting_zone_transaction_is_rejected(spark, warehouse_dir):
    zone = Warehouse(spark, warehouse_dir).zone("conformed")
    stale_transaction = ZoneTransaction(zone)
    stale_transaction.stage("a", table(spark, "id int", (1,)))
    zone.store("b", table(spark, "id int", (2,)))
    with pytest.raises(FileExistsError):
        stale_transaction.publish()
    assert Warehouse(spark, warehouse_dir).table_names() == ["conformed/b"]


@pytest.mark.parametrize(
    ("combine", "amount"),
    [(None, 4), ({"day": "max(day)", "amount": "int(sum(amount))"}, 10)],
)
def test_upserts_keep_one_row_per_key_before_and_after_compaction(
    spark, stored, monkeypatch, combine, amount
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    for batch_id in range(5):
        stored.upsert(
            table(spark, SCHEMA, (0, "a", batch_id), (batch_id + 1, None, 1)),
            ["id"],
            combine,
            mark=batch_id,
        )
    expected = [(0, "a", amount), *((key, None, 1) for key in range(1, 6))]
    assert len(stored.current().upserts) == 2
    assert_rows_equal(stored.read(), expected)
    assert not stored.compact().upserts and stored.mark() == 4
    assert_rows_equal(stored.read(), expected)


def test_uncommitted_writes_are_visible_only_within_transaction(spark, warehouse_dir):
    zone = Warehouse(spark, warehouse_dir).zone("zone")
    zone.store("a", table(spark, "id int", (1,)))
    transaction = ZoneTransaction(zone)
    transaction.stage("a", transaction.read("a").selectExpr("id + 1 AS id"))
    transaction.stage("b", transaction.read("a"))
    assert_rows_equal(zone.read("a"), [(1,)])

    transaction.discard("a")
    transaction.publish()
    assert_rows_equal(transaction.read("a"), [(1,)])
    assert_rows_equal(zone.read("b"), [(2,)])


def test_empty_partitioned_table_preserves_columns(spark, stored):
    stored.replace(table(spark, SCHEMA), "day")
    assert stored.read().columns == ["id", "day", "amount"] and stored.read().isEmpty()


@pytest.mark.parametrize("path", ["raw_carts.parquet", "raw_carts/part-0.parquet"])
def test_error_identifies_missing_source_column_or_table(spark, tmp_path, path):
    (tmp_path / path).parent.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table("raw_carts", []).drop_columns("status"), tmp_path / path
    )
    with pytest.raises(MissingColumnError, match="raw_carts.*status"):
        Sources(spark, tmp_path).read("raw_carts")
    with pytest.raises(MissingTableError, match="raw_users"):
        Sources(spark, tmp_path).read("raw_users")


def test_reads_partitioned_source(spark, tidy_dir, tmp_path):
    carts_df = Sources(spark, tidy_dir).read("raw_carts")
    carts_df.write.partitionBy("user_id").parquet(str(tmp_path / "raw_carts"))
    partitioned_df = Sources(spark, tmp_path).read("raw_carts")
    assert (
        partitioned_df.dtypes == carts_df.dtypes
        and partitioned_df.intersectAll(carts_df).count() == carts_df.count()
    )


def test_temporary_warehouse_uses_checkpoint_directory(spark):
    assert Path(Warehouse(spark).folder).parent == Path(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_shared_directory_is_rejected():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tripweave.schemas import literal_table
from tripweave.storage import files
from tripweave.storage.editions import publish_tables
from tripweave.storage.reclaiming import ReclaimingStore
from tripweave.storage.scratch import (
    iterate_while,
    materialize,
    materialize_step_result,
    scratch_path,
    scratch_scope,
)
from tripweave.storage.store import TableStore, append, replace, upsert


@pytest.fixture
def table(spark):
    return lambda *rows: literal_table(spark, rows, "key string, value int")


def test_upsert_replaces_deletes_and_preserves_rows_by_key(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"t": append(table(("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)))})
    keys = table(("a", 0), ("b", 0), (None, 0)).select("key")
    store.commit({"t": upsert(table(("a", 6), (None, 7)), keys)})
    store.commit({"t": append(table(("b", 8)))})
    reopened = TableStore(spark, tmp_path)
    assert_same_rows(reopened.read("t"), [("a", 6), (None, 7), ("", 5), ("b", 8)])


def test_failed_commit_leaves_all_tables_unchanged(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"a": replace(table(("old", 1))), "b": replace(table(("old", 2)))})
    failing_df = table(("new", 2)).selectExpr(
        "key", "int(raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit({"a": replace(table(("new", 1))), "b": replace(failing_df)})
    reopened = TableStore(spark, tmp_path)
    assert_same_rows(
        reopened.read("a").union(reopened.read("b")), [("old", 1), ("old", 2)]
    )
    # Until a later commit, an orphaned write is indistinguishable from one in progress.
    assert not reopened.unused_folders()
    reopened.save("b", table(("new", 2)))
    assert any("/a/rows/" in folder for folder in reopened.unused_folders())


def test_stale_reader_keeps_snapshot_and_cannot_commit(spark, table, tmp_path):
    TableStore(spark, tmp_path).save("t", table(("first", 1)))
    reader = TableStore(spark, tmp_path)
    TableStore(spark, tmp_path).save("t", table(("second", 2)))
    assert_same_rows(reader.read("t"), [("first", 1)])
    with pytest.raises(FileExistsError):
        reader.save("t", table(("stale", 3)))
    assert_same_rows(TableStore(spark, tmp_path).read("t"), [("second", 2)])


def test_incremental_table_rejects_schema_mismatch(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"t": append(table())})
    with pytest.raises(ValueError, match="other columns"):
        store.save("t", table(("a", 1)).drop("value"))


def test_small_writes_are_compacted_without_rewriting_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripweave.storage.store.MERGE_AFTER_WRITES", 3)
    store = TableStore(spark, tmp_path)
    ids = spark.range(5000, numPartitions=1)
    df = ids.selectExpr("id", "0 AS version", "DATE '2026-02-01' AS day")
    store.commit({"t": append(df, "day")})
    (large_file,) = store.read("t").inputFiles()
    for version in range(1, 6):
        updates = literal_table(
            spark, [(0, version, None)], "id bigint, version int, day date"
        )
        store.commit(
            {"t": upsert(updates, spark.range(0, version + 1, version), "day")}
        )
    unchanged_rows = [(key, 0, date(2026, 2, 1)) for key in range(6, 5000)]
    assert_same_rows(store.read("t"), [(0, 5, None), *unchanged_rows])
    data_files = [name for name in store.read("t").inputFiles() if "/rows/" in name]
    assert large_file in data_files and len(data_files) == 2


def test_large_writes_are_compacted_only_to_purge_replaced_rows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripweave.storage.store.LARGE_WRITE_BYTES", 1)
    store = TableStore(spark, tmp_path)
    for week in (1, 2, 3):
        df = table(*[("feed", n) for n in range(9 * week)])
        store.commit(
            {"log": append(df), "current": upsert(df, df.select("key").distinct())}
        )
    assert (store.read("log").count(), len(store.read("log").inputFiles())) == (54, 3)
    assert (store.read("current").count(), len(store.read("current").inputFiles())) == (
        27,
        1,
    )


def test_opens_latest_and_earlier_versions(spark, table, tmp_path):
    for version in range(1, 7):
        TableStore(spark, tmp_path).save("t", table(("a", version)))
        assert TableStore(spark, tmp_path).version == version
    assert_same_rows(TableStore(spark, tmp_path, version=3).read("t"), [("a", 3)])


def test_date_filter_prunes_replaced_key_partitions(spark, tmp_path):
    days = [date(2026, 2, 1), date(2026, 2, 2)]
    df = literal_table(spark, [("a", day) for day in days], "key string, day date")
    store = TableStore(spark, tmp_path)
    for _ in range(2):
        store.commit({"t": upsert(df, df, "day")})
    (pruned_key_file,) = tmp_path.glob("t/keys/*/day=2026-02-02/*.parquet")
    pruned_key_file.write_bytes(b"deliberately unreadable")
    assert_same_rows(store.read("t", F.col("day") == days[0]), [("a", days[0])])


def test_reclaim_purges_only_replaced_rows_written_by_current_run(
    spark, table, tmp_path
):
    store = ReclaimingStore(spark, tmp_path)
    store.commit({"t": append(table(("a", 1), ("a", 1), ("b", 2)))})
    store.commit({"t": upsert(table(("a", 3)), table(("a", 0)).select("key"))})
    assert store.reclaim("t") == {"t": (2, 2, 2)}
    remaining_files = sorted(tmp_path.rglob("*"))
    assert store.reclaim("t") == {"t": (2, 0, 2)}
    assert sorted(tmp_path.rglob("*")) == remaining_files

    next_run_store = ReclaimingStore(spark, tmp_path)
    next_run_store.commit({"t": upsert(table(("b", 4)), table(("b", 0)).select("key"))})
    next_run_store.reclaim("t")
    assert all(path.exists() for path in remaining_files)
    assert_same_rows(TableStore(spark, tmp_path).read("t"), [("a", 3), ("b", 4)])


def test_interrupted_reclaim_preserves_live_rows(spark, table, tmp_path):
    store = ReclaimingStore(spark, tmp_path)
    store.commit({"t": append(table(("a", 1), ("b", 2)))})
    store.commit({"t": upsert(table(), table(("a", 0)).select("key"))})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files.OwnedFolder, "remove", lambda folder: 1 / 0)
        store.reclaim("t")
    assert_same_rows(TableStore(spark, tmp_path).read("t"), [("b", 2)])
    assert store.reclaim("t")["t"].stored_rows == 1


def test_publish_replaces_previous_version_only_on_success(spark, table, tmp_path):
    def read_published_rows():
        arrow_table = pq.read_table(tmp_path / "editions" / "t")
        rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
        assert_same_rows(spark.table("editions.t"), rows)
        return rows

    publish_tables({"t": table(("first", 1))}, tmp_path, "editions")
    assert read_published_rows() == [("first", 1)]
    publish_tables({"t": table(("second", 2), ("second", 2))}, tmp_path, "editions")
    failing_df = table(("third", 3)).selectExpr(
        "int(raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        publish_tables(
            {"t": table(("third", 3)), "u": failing_df}, tmp_path, "editions"
        )
    assert read_published_rows() == [("second", 2)] * 2


def test_materialize_step_result_deletes_intermediate_files(table):
    intermediate_files = []

    def step(df):
        intermediate_files.extend(materialize(df).inputFiles())
        return df.groupBy("key").count()

    assert_same_rows(
        materialize_step_result(step, table(("a", 1), ("a", 2))), [("a", 2)]
    )
    assert intermediate_files and not any(
        Path(name.removeprefix("file:")).exists() for name in intermediate_files
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, table):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope(spark):
        (file_uri,) = materialize(table(("a", 1))).inputFiles()
        path = Path(file_uri.removeprefix("file:"))
        assert path.exists() and checkpoint_dir.removeprefix("file:") in file_uri
    assert not path.exists()


def test_iterate_while_keeps_only_latest_table(table):
    stale_files = []

    def double_values(df):
        stale_files.extend(df.inputFiles())
        return df.withColumn("value", F.col("value") * 2)

    assert_same_rows(
        iterate_while(table(("a", 1)), double_values, F.max("value") < 5), [("a", 8)]
    )
    assert len(stale_files) == 3
    assert not any(Path(name.removeprefix("file:")).exists() for name in stale_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}))

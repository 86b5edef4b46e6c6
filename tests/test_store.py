"""Publishing a version to the output store is atomic and idempotent."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skyledger.operators.frames import pin, pin_as_table
from skyledger.session import run_concurrently
from skyledger.sources import store as store_module
from skyledger.sources.files import escape_glob
from skyledger.sources.store import (
    REMOVED,
    Append,
    AppendToLog,
    ConflictError,
    Replace,
    Store,
    Upsert,
)
from tests.support.tables import to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out [1]")


def test_publish_is_idempotent_per_label(spark, store):
    first = store.publish(
        "first",
        lambda _: {"log": Append(spark.range(2)), "state": Replace(spark.range(1))},
    )
    second = store.publish("second", lambda _: {"log": Append(spark.range(2, 3))})
    republished = Store(spark, store.folder).publish(
        "first", lambda _: pytest.fail("built twice")
    )

    assert (
        first.number,
        second.number,
        republished.number,
        store.current().number,
    ) == (0, 1, 0, 1)
    assert to_sorted_tuples(republished.table("log")) == [(0,), (1,)]
    assert to_sorted_tuples(second.table("log")) == [(0,), (1,), (2,)]
    assert (
        to_sorted_tuples(second.written("log")),
        to_sorted_tuples(second.written("state")),
    ) == ([(2,)], [])


@pytest.mark.parametrize("fails", [False, True])
def test_publish_cleans_up_only_tables_materialized_during_build(spark, store, fails):
    def materialize_table(materialize=pin_as_table):
        df = materialize(spark.range(2))
        files.append(Path(df.inputFiles()[0].removeprefix("file:")))
        return df

    def build(_):
        df = existing_df.union(materialize_table(pin)).union(
            *run_concurrently(spark, materialize_table)
        )
        if fails:
            raise InterruptedError
        return {"rows": Replace(df)}

    files = []
    existing_df = materialize_table()
    with suppress(InterruptedError):
        assert store.publish("only", build).table("rows").count() == 6
    materialize_table()

    assert [file.exists() for file in files] == [True, False, False, True]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.publish(
        "sound", lambda _: {"a": Replace(spark.range(1)), "b": Replace(spark.range(1))}
    )
    failing_df = spark.range(1).where("raise_error('lost') IS NULL")

    with pytest.raises(PySparkException, match="lost"):
        store.publish(
            "retried",
            lambda _: {"a": Replace(spark.range(5, 6)), "b": Replace(failing_df)},
        )
    assert to_sorted_tuples(store.current().table("a")) == [(0,)]

    retried = store.publish(
        "retried",
        lambda _: {"a": Replace(spark.range(5, 6)), "b": Replace(spark.range(0))},
    )
    assert (
        to_sorted_tuples(retried.table("a")),
        to_sorted_tuples(retried.table("b")),
    ) == ([(5,)], [])


def test_rejects_concurrent_writer_and_schema_mismatch(spark, store):
    def build_with_concurrent_commit(_):
        store.publish("faster", lambda _: {"a": Append(spark.range(1))})
        return {"a": Append(spark.range(1))}

    with pytest.raises(RuntimeError, match="another job"):
        store.publish("slower", build_with_concurrent_commit)
    with pytest.raises(ValueError, match="columns"):
        store.publish("renamed", lambda _: {"a": Append(spark.range(1).toDF("other"))})


def test_compaction_preserves_data_and_never_rewrites_appended_parts(spark, store):
    expected = {}
    for batch in range(10):
        key, is_removed = batch % 4, batch % 3 == 2
        batch_df = spark.sql(
            f"SELECT {key} AS key, {batch} AS batch, {is_removed} AS {REMOVED}"
        )
        writes = {
            "state": Upsert(batch_df, ["key"]),
            "log": Append(batch_df.select("batch")),
        }
        current_version = store.publish(
            f"batch {batch}", lambda _, writes=writes: writes
        )
        expected = {
            k: v
            for k, v in {**expected, key: batch}.items()
            if not (k == key and is_removed)
        }
        assert dict(to_sorted_tuples(current_version.table("state"))) == expected

    assert len(current_version.parts("state")) <= 4
    assert current_version.parts("log") == [
        store.version(number).parts("log")[-1] for number in range(10)
    ]
    assert to_sorted_tuples(current_version.table("log")) == [
        (batch,) for batch in range(10)
    ]
    assert Store(spark, store.folder).current().number == 9


def test_manifest_size_is_bounded_and_empty_writes_leave_no_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MANIFEST", 3)
    empty_df = spark.range(5).where("id < rand() - 1")
    for batch in range(8):
        store.publish(
            f"{batch}",
            lambda _, n=batch: {
                "log": Append(spark.range(n, n + 1)),
                "rare": Append(empty_df),
            },
        )

    assert (
        store.publish("idle", lambda _: {"log": Append(empty_df)}, if_changed=True)
        is None
    )
    assert to_sorted_tuples(store.current().table("log")) == [
        (batch,) for batch in range(8)
    ]
    assert (
        to_sorted_tuples(store.current().table("rare"))
        == list(Path(store.folder, "rare").iterdir())
        == []
    )
    assert (
        max(
            file.read_text().count("log/")
            for file in Path(store.folder, "_versions").glob("*.json")
        )
        == 4
    )


def test_log_hides_failed_writes_and_recovers_interrupted_commits(
    spark, store, monkeypatch
):
    def read_visible_rows():
        return to_sorted_tuples(
            spark.read.option("recursiveFileLookup", True).parquet(
                escape_glob(f"{store.folder}/log")
            )
        )

    def make_log_append(number):
        return AppendToLog(spark.sql(f"SELECT 'a' AS topic, {number} AS number"))

    store.publish("first", lambda _: {"log": make_log_append(1)})
    with pytest.raises(PySparkException, match="lost"):
        store.publish(
            "failed",
            lambda _: {
                "log": make_log_append(2),
                "b": Replace(spark.sql("SELECT int(raise_error('lost')) n")),
            },
        )
    assert read_visible_rows() == [("a", 1)]

    with monkeypatch.context() as patch:
        patch.setattr(Store, "_reveal", lambda *_: None)
        store.publish("decided", lambda _: {"log": make_log_append(3)})
    assert (read_visible_rows(), store.current().number) == ([("a", 1)], 0)

    recovered = Store(spark, store.folder).publish(
        "decided", lambda _: pytest.fail("built twice")
    )
    assert (
        read_visible_rows()
        == to_sorted_tuples(recovered.table("log"))
        == [("a", 1), ("a", 3)]
    )


def test_rejects_run_settings_that_conflict_with_stored_settings(spark, store):
    store.publish(
        "first", lambda _: {"a": Append(spark.range(1))}, {"the input": "old"}
    )
    store.publish("second", lambda _: {"a": Append(spark.range(1))})
    with pytest.raises(
        ConflictError, match="the input is old, but for this run it is new"
    ):
        store.publish("first", lambda _: pytest.fail("built"), {"the input": "new"})

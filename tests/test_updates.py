from unittest import mock

import pytest

from doiweave import filesystem
from doiweave.errors import WriteConflictError
from doiweave.session import overriding
from doiweave.sinks.batch_store import BUCKET_BYTES_SETTING, BatchStore, StoredTable
from tests.support.data import to_multiset, document, rows, write_files

LOG_TABLE = StoredTable("log", "key STRING, version INT")
LAST_WRITE_TABLE = StoredTable("last-written", LOG_TABLE.schema, keys=("key",))
MAX_VERSION_TABLE = StoredTable(
    "greatest", LOG_TABLE.schema, keys=("key",), order=("version",)
)


def test_store_reads_only_committed_batches_before_and_after_compaction(
    spark, tmp_path
):
    def write_batch(store, batch_no, values):
        batch_df = spark.createDataFrame(values, LOG_TABLE.schema)
        store.write_all(
            batch_no,
            dict.fromkeys([LOG_TABLE, LAST_WRITE_TABLE, MAX_VERSION_TABLE], batch_df),
        )

    store = BatchStore(spark, str(tmp_path), max_folders=2)
    batches = [
        [("a", 5), ("b", 1), ("c", 1)],
        [("a", 2)],
        [("b", 3)],
        [("a", 4), ("d", 1)],
    ]
    write_batch(store, 0, [("abandoned", 0)])
    assert store.read(LOG_TABLE).isEmpty()
    for batch_no, values in enumerate(batches):
        write_batch(store, batch_no, values)
        store.commit(batch_no, f"2021-0{batch_no}/é")
    write_batch(store, 4, [("a", 9)])

    # Simulate the files left behind by an interrupted compaction.
    write_files(
        tmp_path,
        {
            "greatest/0-3/part-00000.parquet": "cut off",
            "greatest/notes.txt": "not ours",
        },
    )

    reopened = BatchStore(spark, str(tmp_path))
    assert (tmp_path / "greatest/0-2").exists()
    assert reopened.next_batch_no == 4 and reopened.has_label("2021-03/é")
    assert to_multiset(reopened.read(LOG_TABLE).drop("batch_no")) == to_multiset(
        sum(batches, [])
    )
    assert to_multiset(reopened.read(LAST_WRITE_TABLE)) == to_multiset(
        [("a", 4, 3), ("b", 3, 2), ("c", 1, 0), ("d", 1, 3)]
    )
    assert to_multiset(reopened.read(MAX_VERSION_TABLE)) == to_multiset(
        [("a", 5, 0), ("b", 3, 2), ("c", 1, 0), ("d", 1, 3)]
    )
    assert rows(
        reopened.read(MAX_VERSION_TABLE, matching=spark.sql("SELECT 'a' AS key"))
    ) == [("a", 5, 0)]


def test_compaction_skips_large_old_folder(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), max_folders=2)
    for batch_no, n_keys in enumerate([20_000, 3, 2]):
        store.write(
            LAST_WRITE_TABLE,
            batch_no,
            spark.range(n_keys).selectExpr("string(id) AS key", "0 AS version"),
        )
        store.commit(batch_no)
    assert sorted(folder.name for folder in tmp_path.glob("last-written/*")) == [
        "0-0",
        "1-1",
        "1-2",
        "2-2",
    ]
    assert dict(rows(store.read(LAST_WRITE_TABLE).groupBy("batch_no").count())) == {
        0: 19_997,
        1: 1,
        2: 2,
    }


def test_store_skips_listing_after_first_batch_but_detects_write_conflicts(
    spark, tmp_path
):
    def append_batch(store, batch_no):
        store.write(
            LOG_TABLE, batch_no, spark.sql(f"SELECT 'a' AS key, {batch_no} AS version")
        )
        store.commit(batch_no)

    store = BatchStore(spark, str(tmp_path), max_folders=2)
    expected = to_multiset(("a", n, n) for n in range(6))
    append_batch(store, 0)
    with mock.patch.object(filesystem, "list_names", side_effect=AssertionError):
        for batch_no in range(1, 6):
            append_batch(store, batch_no)
        assert to_multiset(store.read(LOG_TABLE)) == expected

    concurrent_store = BatchStore(spark, str(tmp_path))
    assert to_multiset(concurrent_store.read(LOG_TABLE)) == expected
    append_batch(concurrent_store, 6)
    with pytest.raises(WriteConflictError, match="already committed"):
        append_batch(store, 6)


def make_doi_node(identifier: str, doi: str) -> dict:
    return {"iri": identifier, "type": "doi", "id": doi}


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path, as_if_large):
    table = StoredTable("log", LOG_TABLE.schema, searched_by=("key",))
    store = BatchStore(spark, str(tmp_path))
    with overriding(spark, {BUCKET_BYTES_SETTING: "3000"}):
        for batch_no, n_keys in enumerate([20_000, 10]):
            store.write(
                table,
                batch_no,
                spark.range(n_keys).selectExpr("string(id) AS key", "0 AS version"),
            )
            store.commit(batch_no)
    (target_bucket,) = rows(
        spark.read.parquet(f"{tmp_path}/log/0-1")
        .filter("key = '7'")
        .select("key_bucket")
        .distinct()
    )
    other_bucket_files = [
        path
        for path in tmp_path.glob("log/**/*.parquet")
        if path.parent.name != f"key_bucket={target_bucket[0]}"
    ]
    assert len(other_bucket_files) > 30
    for path in other_bucket_files:
        path.write_text("Damaged on purpose, so that reading it would fail.")
    assert to_multiset(
        store.read(table, matching=spark.sql("SELECT '7' AS key"))
    ) == to_multiset([("7", 0, 0), ("7", 0, 1)])

"""Tests for store writes, transactions and compaction, and for scratch directory management."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from matchloom import scratch
from matchloom.sources import store as store_module
from matchloom.sources.store import Append, Replace, Store, Upsert
from tests.awkward import NAMES
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id bigint, text string"
    ).coalesce(1)


def test_writes_apply_in_order_and_persist_across_store_instances(spark, store, rows):
    tables = Store(spark, store)
    tables.write(notes=Append(rows((1, "a"), (1, "b"), (2, "c"))))
    tables.write(notes=Upsert(rows((1, "d"), (3, "e")), ["id"]))
    snapshot_df = tables.read("notes")
    tables.write(notes=Append(rows((1, "f")).select("text", "id")))
    tables.write(notes=Upsert(rows((3, None)), ["id"]))
    assert_rows_equal(
        Store(spark, store).read("notes"), [(1, "d"), (1, "f"), (2, "c"), (3, None)]
    )
    tables.write(notes=Replace(tables.read("notes").filter("id = 2")))
    assert_rows_equal(Store(spark, store).read("notes"), [(2, "c")])
    assert_rows_equal(snapshot_df, [(1, "d"), (2, "c"), (3, "e")])


def test_failed_write_rolls_back_transaction(spark, store, rows):
    tables = Store(spark, store)
    tables.write(notes=Append(rows((1, "a"))))
    with pytest.raises(Exception, match="disk full"), tables.transaction():
        tables.write(notes=Append(rows((2, "b"))))
        assert tables.read("notes").count() == 2
        tables.write(
            other=Append(
                spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
            )
        )
    for reader in (tables, Store(spark, store)):
        assert "other" not in reader
        assert_rows_equal(reader.read("notes"), [(1, "a")])


def test_write_from_stale_version_is_rejected(spark, store, rows):
    first_writer = Store(spark, store)
    stale_writer = Store(spark, store)
    first_writer.write(notes=Append(rows((1, "a"))))
    with pytest.raises(FileExistsError):
        stale_writer.write(notes=Append(rows((2, "b"))))
    assert_rows_equal(Store(spark, store).read("notes"), [(1, "a")])


def test_match_records_cannot_be_upserted(spark, store):
    tables = Store(spark, store)
    with pytest.raises(ValueError, match="appended to or replaced"):
        tables.write(
            match_records=Upsert(
                tables.read("match_records"), ["tournament_id", "match_id"]
            )
        )
    assert "match_records" not in Store(spark, store)


def test_compaction_does_not_rewrite_base_part(spark, store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    tables = Store(spark, store)
    tables.write(notes=Replace(rows((1, "a"), (2, "b"), (3, "c"))))
    [base_path] = tables.paths("notes")
    tables.write(notes=Upsert(rows((1, "d")), ["id"]))
    tables.write(notes=Append(rows((1, "e"), (2, "f"))))
    tables.write(notes=Upsert(rows((1, "g"), (4, "h")), ["id"]))
    tables.write(notes=Append(rows((4, "i"))))
    assert len(tables.paths("notes")) == 3 and tables.paths("notes")[0] == base_path
    assert_rows_equal(
        tables.read("notes"),
        [(1, "g"), (2, "b"), (2, "f"), (3, "c"), (4, "h"), (4, "i")],
    )
    assert_rows_equal(
        tables.read("notes", among=spark.range(1, 4, 2)), [(1, "g"), (3, "c")]
    )


def test_compacted_part_is_not_rewritten_by_next_compaction(
    spark, store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 5)
    tables = Store(spark, store)
    for row_id in range(10):
        tables.write(notes=Append(rows((row_id, "a"))))
        if row_id == 5:
            first_compaction_paths = tables.paths("notes")
    assert (
        len(first_compaction_paths) == 2
        and tables.paths("notes")[:-1] == first_compaction_paths
    )
    assert_rows_equal(tables.read("notes"), [(row_id, "a") for row_id in range(10)])


def test_csv_round_trip_preserves_special_characters(spark, store, rows):
    records = list(
        enumerate(
            [
                *NAMES,
                *(
                    a + b + c
                    for a in '"\r\n ,\\x'
                    for b in '"\r\n ,\\x'
                    for c in ('"', "\n", "")
                ),
            ]
        )
    )
    tables = Store(spark, store)
    tables.write(notes=Replace(rows(*records), "csv"))
    assert_rows_equal(tables.read("notes"), records)


def test_temporary_tables_removes_only_tables_created_in_scope(spark, rows):
    def get_input_files(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    retained_df = scratch.materialize(rows((1, "a")))
    with scratch.temporary_tables():
        temp_files = get_input_files(scratch.materialize(retained_df))
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert all(
        file.exists() and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in get_input_files(retained_df)
    )


def test_keeps_only_result_leaves_no_intermediate_tables(
    spark, rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))

    @scratch.keeps_only_result
    def duplicate_rows(df):
        intermediate_df = scratch.materialize(df)
        result_df = scratch.materialize(intermediate_df.union(intermediate_df))
        scratch.drop_temporary_table(intermediate_df)
        assert len(list(tmp_path.glob("*/*"))) == 1
        return result_df

    assert_rows_equal(duplicate_rows(rows((1, "a"))), [(1, "a")] * 2)
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

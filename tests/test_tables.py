"""Tests for versioned tables and the incremental stores built on them."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    limits,
    make_line,
    parts_read,
    stopping_at,
    collect_sorted_tuples,
    write_rows,
)
from tillwise.errors import StorageError
from tillwise.jobs.incremental import (
    FeatureStore,
    InteractionStore,
    split_loads_by_date,
)
from tillwise.jobs.preprocess import backfill_snapshots
from tillwise.jobs.products import merge_product_list, start_catalog
from tillwise.operators.features import customer_features
from tillwise.queries.customers_sql import INCREMENTAL_CUSTOMER_FEATURES
from tillwise.queries.recommendations_sql import INCREMENTAL_INTERACTIONS
from tillwise.queries.shop import AS_OF, LOAD_BOUNDARIES
from tillwise.settings import BLOCK_BYTES, HOT_KEY_ROWS
from tillwise.sources import tables, versions
from tillwise.sources.tables import Table, read_table
from tillwise.sources.versions import VersionedFolder, find_unused_paths


def _rows(spark, **values: int):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_reopened_folder_finds_latest_commit(spark, tmp_path):
    for version in range(11):
        folder = VersionedFolder(spark, str(tmp_path))
        assert [record["n"] for record in folder.history()] == list(range(version))[
            ::-1
        ]
        folder.commit({"n": version})


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedFolder(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.commit({})
    with pytest.raises(StorageError):
        second_writer.commit({})


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = Table(spark, str(tmp_path), ["key"])
    table.upsert(_rows(spark, a=1, b=1, c=1), 0)
    table.upsert(_rows(spark, b=2, d=2), 1, gone=_rows(spark, c=0))
    table.upsert(_rows(spark, b=3, c=3), 2, gone=_rows(spark, d=0))
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [
        ("a", 1),
        ("b", 3),
        ("c", 3),
    ]
    table.upsert(_rows(spark, a=4), 3)
    Table(spark, str(tmp_path)).upsert(_rows(spark, a=99), 3)
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [
        ("a", 4),
        ("b", 3),
        ("c", 3),
    ]


def test_compaction_keeps_commit_records_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PIECES_PER_MERGE", 3)
    for batch_id in range(20):
        Table(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    piece_counts = [
        len(record["pieces"])
        for record in VersionedFolder(spark, str(tmp_path)).history()
    ]
    assert piece_counts[::-1] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
        3,
        2,
        3,
        4,
        3,
        4,
        5,
        2,
        3,
        4,
    ]
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [
        (batch_id,) for batch_id in range(20)
    ]


def test_partition_read_returns_latest_version_of_moved_row(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], part="value")
    table.upsert(_rows(spark, a=1, b=1, c=3), 0)
    table.upsert(_rows(spark, b=2), 1)
    assert collect_sorted_tuples(table.read({"1"})) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read({"2"})) == [("b", 2)]


def test_single_customer_load_reads_only_one_bucket(spark, odd_shop, tmp_path):
    feature_store = FeatureStore(spark, str(tmp_path))
    interaction_store = InteractionStore(spark, f"{tmp_path}/pairs")
    small_df = create_df(spark, [make_line("7")])
    feature_store.apply(odd_shop.lines(), "all", AS_OF)
    interaction_store.apply(odd_shop.lines(), "all")
    with parts_read(f"{tmp_path}/activity") as feature_partitions:
        feature_store.apply(small_df, "small", AS_OF)
    with parts_read(f"{tmp_path}/pairs") as interaction_partitions:
        interaction_store.apply(small_df, "small")
    assert len(feature_partitions) == len(interaction_partitions) == 1
    assert len(list(tmp_path.glob("pairs/*/part=*"))) > 10
    expected_df = customer_features(odd_shop.lines().union(small_df), AS_OF)
    assert_same_rows(
        collect_dicts(feature_store.read().drop("last_loaded_on")),
        collect_dicts(expected_df),
    )


def test_uncommitted_write_is_invisible_and_no_files_are_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    with pytest.raises(StorageError):
        table.read()
    table.replace(_rows(spark, a=1))
    snapshot_df = table.read()
    with stopping_at(str(tmp_path)):
        table.replace(_rows(spark, a=2))
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [("a", 1)]
    table.replace(_rows(spark, a=3))
    assert collect_sorted_tuples(table.read()) == [("a", 3)] and collect_sorted_tuples(
        snapshot_df
    ) == [("a", 1)]
    assert (tmp_path / "notes.txt").read_text() == "kept"
    unused_df = spark.read.parquet(*find_unused_paths(spark, str(tmp_path)))
    assert collect_sorted_tuples(unused_df) == [("a", 1), ("a", 2)]


def test_feature_store_resumes_from_first_uncommitted_load(spark, odd_shop, tmp_path):
    loads = list(split_loads_by_date(odd_shop.lines(), LOAD_BOUNDARIES))

    def apply_loads(count: int) -> list[bool]:
        store = FeatureStore(spark, str(tmp_path))
        return [store.apply(lines_df, name, AS_OF) for name, lines_df in loads[:count]]

    apply_loads(1)
    with stopping_at(f"{tmp_path}/features"):
        apply_loads(2)
    with limits(spark, {BLOCK_BYTES: 1, HOT_KEY_ROWS: 25}):
        assert apply_loads(3) == [False, True, True]
    assert apply_loads(3) == [False] * 3
    stored_df = FeatureStore(spark, str(tmp_path)).read()
    assert_same_rows(
        collect_dicts(stored_df), odd_shop.sql(INCREMENTAL_CUSTOMER_FEATURES)
    )


def test_feature_store_handles_late_data_and_advancing_as_of(spark, tmp_path):
    first_load = [
        make_line("quiet", "2024-06-01 10:00:00", "10001"),
        make_line("quiet", "2024-06-01 10:00:00", "10002"),
        make_line("split", "2024-07-20 10:00:00", "10001"),
        make_line("split", "2024-07-20 10:25:00", "10002"),
    ]
    second_load = [
        make_line("split", "2024-07-20 10:12:00", quantity=0),
        make_line("new", "2024-08-15 10:00:00"),
    ]
    store = FeatureStore(spark, str(tmp_path))
    next_as_of = datetime(2024, 9, 1)
    store.apply(create_df(spark, first_load), "july", datetime(2024, 8, 1))
    assert collect_sorted_tuples(store.read(), "customer_id", "target") == [
        ("quiet", 0),
        ("split", 1),
    ]
    store.apply(create_df(spark, second_load), "august", next_as_of)
    assert collect_sorted_tuples(store.read(), "customer_id", "target") == [
        ("new", 1),
        ("quiet", 1),
        ("split", 0),
    ]
    expected_df = customer_features(
        create_df(spark, first_load + second_load), next_as_of
    )
    assert collect_sorted_tuples(
        store.read().drop("last_loaded_on")
    ) == collect_sorted_tuples(expected_df)


def test_interaction_store_resumes_from_first_uncommitted_load(
    spark, odd_shop, tmp_path
):
    loads = list(split_loads_by_date(odd_shop.lines(), LOAD_BOUNDARIES))

    def apply_loads(count: int) -> list[bool]:
        store = InteractionStore(spark, str(tmp_path))
        return [store.apply(lines_df, name) for name, lines_df in loads[:count]]

    apply_loads(1)
    with stopping_at(str(tmp_path)):
        apply_loads(2)
    assert apply_loads(3) == [False, True, True]
    assert apply_loads(3) == [False] * 3
    stored_df = read_table(spark, str(tmp_path))
    assert_same_rows(collect_dicts(stored_df), odd_shop.sql(INCREMENTAL_INTERACTIONS))


def test_snapshot_backfill_overwrites_only_affected_dates(spark, tmp_path):
    def run_backfill(name: str, lines: list[tuple]) -> list[tuple]:
        backfill_snapshots(spark, write_rows(tmp_path / name, lines), f"{tmp_path}/out")
        return collect_sorted_tuples(
            read_table(spark, f"{tmp_path}/out"), "as_of", "customer_id"
        )

    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    january_line = make_line("a", "2024-01-31 23:59:59", loaded="2024-02-01")
    late_line = make_line("b", "2024-01-05 10:00:00", loaded="2024-03-02")
    assert run_backfill("first", [january_line, late_line]) == [
        (february, "a"),
        (march, "a"),
    ]
    corrected_line = make_line("c", "2024-02-10 10:00:00", loaded="2024-03-01")
    assert run_backfill("second", [corrected_line]) == [(february, "a"), (march, "c")]


def test_merge_product_list_is_idempotent(spark, odd_shop, tmp_path):
    products_path = odd_shop.path("products")
    output_dir = str(tmp_path)
    start_catalog(spark, odd_shop.path("invoice_lines"), output_dir)
    assert {"inserted", "updated"} <= set(
        merge_product_list(spark, products_path, output_dir)
    )
    merged_rows = collect_sorted_tuples(read_table(spark, f"{output_dir}/catalog"))
    assert set(merge_product_list(spark, products_path, output_dir)) == {
        "kept",
        "unchanged",
    }
    assert (
        collect_sorted_tuples(read_table(spark, f"{output_dir}/catalog")) == merged_rows
    )

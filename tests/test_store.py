from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from auditloom import Store
from auditloom.operators.pruning import (
    filter_after,
    filter_date_range,
    find_covering_ranges,
)
from auditloom.session import using_settings
from auditloom.sources.store import read_table
from auditloom.sources.tables import Table
from auditloom.sources.workspace import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    shared_folder,
)
from tests.support import (
    timestamp_at,
    get_file_mtimes,
    make_df,
    count_rows_read,
    values,
)

DAY = 86_400
NOTES = Table(
    "notes", {"event_time": "timestamp", "text": "string"}, day_of="event_time"
)
TOTALS = Table("totals", {"key": "string", "total": "int"}, upsert_key=("key",))


def make_notes_df(spark, **day_by_text: int):
    return make_df(
        spark,
        NOTES.schema,
        [
            {"event_time": timestamp_at(day * DAY), "text": text}
            for text, day in day_by_text.items()
        ],
    )


def totals(spark, *pairs):
    return make_df(
        spark, TOTALS.schema, [{"key": key, "total": total} for key, total in pairs]
    )


def append(store, table, df, replacing_days=None):
    with store.load() as load:
        if replacing_days:
            load.empty(table, replacing_days)
        load.append(table, df)


def test_unwritten_table_is_empty_but_missing_path_raises(spark, store):
    assert store.read(NOTES).columns == ["event_time", "text", "event_date"]
    assert store.read(NOTES).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, store.root, NOTES)
    with pytest.raises(FileNotFoundError):
        Store(spark, store.root, history=f"{store.root}-misspelt")


def test_rows_are_partitioned_by_utc_day(spark, store):
    day_boundary_rows = [
        {"event_time": timestamp_at(DAY / 2 - 1)},
        {"event_time": timestamp_at(DAY / 2)},
    ]
    append(store, NOTES, make_df(spark, NOTES.schema, day_boundary_rows))
    partition_dirs = {
        path.parent.name
        for path in get_file_mtimes(store.root)
        if path.suffix == ".parquet"
    }
    assert partition_dirs == {"event_date=2026-04-20", "event_date=2026-04-21"}


def test_table_is_readable_as_plain_parquet(spark, store):
    append(store, NOTES, make_notes_df(spark, a=0, b=1))
    append(store, NOTES, make_notes_df(spark, c=1))
    assert values(spark.read.parquet(f"{store.root}/notes").drop("load_id")) == values(
        store.read(NOTES)
    )


def test_task_output_from_aborted_write_is_never_published(spark, store):
    orphaned_task_dir = f"{store.root}/notes/_temporary/0/task_202604200000_0001_m_000000/event_date=2026-04-20"
    make_notes_df(spark, lost=0).write.parquet(orphaned_task_dir)
    assert store.read(NOTES).isEmpty()
    append(store, NOTES, make_notes_df(spark, kept=0))
    assert values(store.read(NOTES), "text") == ["kept"]


def test_load_writes_files_with_disjoint_time_ranges(spark, store):
    shuffled_df = make_df(
        spark,
        NOTES.schema,
        [{"event_time": timestamp_at(second * 97)} for second in range(2_000)],
    ).repartition(8)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        append(store, NOTES, shuffled_df)
    times_by_file = (
        pq.read_table(path)["event_time"].to_pylist()
        for path in Path(store.root).glob("notes/*/*.parquet")
    )
    sorted_times_by_file = sorted(times_by_file)
    num_days, num_tasks = 3, 8
    assert num_tasks <= len(sorted_times_by_file) < num_tasks + num_days
    assert [time for file_times in sorted_times_by_file for time in file_times] == [
        timestamp_at(second * 97) for second in range(2_000)
    ]


def test_partition_overwrite_hides_history_and_earlier_loads_without_modifying_files(
    spark, tmp_path
):
    make_notes_df(spark, old_0=0, old_1=1, old_2=2).write.parquet(
        str(tmp_path / "history" / "notes.parquet")
    )
    store = Store(spark, str(tmp_path / "store"), history=str(tmp_path / "history"))
    append(store, NOTES, make_notes_df(spark, first_0=0, first_1=1, first_2=2))
    snapshot_df = store.read(NOTES)
    mtimes_before = get_file_mtimes(tmp_path)

    append(
        store,
        NOTES,
        make_notes_df(spark, second_1=1, second_2=2),
        replacing_days=[date(2026, 4, 20), date(2026, 4, 21)],
    )
    append(store, NOTES, make_notes_df(spark, third_1=1))

    reopened = Store(spark, store.root)
    assert values(reopened.read(NOTES), "text") == [
        "first_2",
        "old_2",
        "second_1",
        "second_2",
        "third_1",
    ]
    assert snapshot_df.count() == 6
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_history_can_use_different_partition_columns(spark, tmp_path):
    history_df = make_notes_df(spark, old=0).selectExpr(
        "*", "'north' as site", "date '2026-04-20' as event_date"
    )
    history_df.write.partitionBy("site", "event_date").parquet(
        str(tmp_path / "notes.parquet")
    )
    store = Store(spark, str(tmp_path))
    append(store, NOTES, make_notes_df(spark, new=1))
    assert values(store.read(NOTES)) == [
        (timestamp_at(0), "old", date(2026, 4, 20)),
        (timestamp_at(DAY), "new", date(2026, 4, 21)),
    ]


def test_store_can_use_another_store_as_history(spark, store, tmp_path):
    append(store, NOTES, make_notes_df(spark, inherited=0))
    derived_store = Store(spark, str(tmp_path / "successor"), history=store.root)
    append(derived_store, NOTES, make_notes_df(spark, own=0))
    assert values(
        Store(spark, derived_store.root, history=derived_store.root).read(NOTES), "text"
    ) == ["inherited", "own"]
    assert values(store.read(NOTES), "text") == ["inherited"]


def test_upsert_keeps_latest_row_per_key(spark, store):
    append(store, TOTALS, totals(spark, ("a", 1), ("b", 9), (None, 1)))
    append(store, TOTALS, totals(spark, ("b", 2), (None, 2)))
    assert values(store.read(TOTALS)) == [(None, 2), ("a", 1), ("b", 2)]


def test_store_copy_contains_only_current_rows(spark, store, tmp_path):
    append(store, NOTES, make_notes_df(spark, a=0, replaced=1))
    append(
        store, NOTES, make_notes_df(spark, b=0, c=1), replacing_days=[date(2026, 4, 21)]
    )
    for total in (1, 2):
        append(store, TOTALS, totals(spark, ("a", total)))
    mtimes_before = get_file_mtimes(store.root)

    copy = store.copy_to(str(tmp_path / "copy"), [NOTES, TOTALS])
    assert values(spark.read.parquet(copy.folder(NOTES)), "text") == ["a", "b", "c"]
    assert values(spark.read.parquet(copy.folder(TOTALS)), "total") == [2]
    assert len(copy.read(NOTES).inputFiles()) == 2
    assert get_file_mtimes(store.root) == mtimes_before
    with pytest.raises(FileExistsError):
        store.copy_to(copy.root, [NOTES])


def test_time_range_read_lists_only_matching_partitions(spark, store):
    append(store, NOTES, make_notes_df(spark, a=0, b=1, c=2))
    pruned_df = store.read(NOTES, find_covering_ranges(make_notes_df(spark, wanted=1)))
    assert values(pruned_df, "text") == ["b"]
    assert len(pruned_df.inputFiles()) == 1


def test_small_key_lookup_skips_non_matching_files(spark, store):
    lookup_table = Table(
        "numbered", {"total": "int", "key": "string"}, looked_up_by=("key",)
    )
    for start in (0, 1_000, 2_000):
        append(
            store,
            lookup_table,
            totals(
                spark, *((f"k{n}", n) for n in range(start, start + 1_000))
            ).coalesce(1),
        )
    matched_df = store.look_up(
        lookup_table, totals(spark, ("k1500", 0), ("unknown", 0))
    )
    assert values(matched_df, "total") == [1_500]
    assert count_rows_read(spark, matched_df.collect) <= 1_000
    assert store.highest(lookup_table, "total", 0) == 2_999
    assert count_rows_read(spark, lambda: store.highest(lookup_table, "total", 0)) == 0


def test_time_filters_prune_partitions(spark, store):
    append(store, NOTES, make_notes_df(spark, early=0, late=2))
    for path in Path(store.root).glob("notes/event_date=2026-04-20/*.parquet"):
        path.write_text("damaged on purpose, so that reading it would fail")
    assert values(filter_after(store.read(NOTES), timestamp_at(DAY)), "text") == [
        "late"
    ]
    assert values(
        filter_date_range(store.read(NOTES), date(2026, 4, 22), date(2026, 4, 22)),
        "text",
    ) == ["late"]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert values(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    materialize(spark.range(1), "bystander")
    mtimes_before = get_file_mtimes(shared_folder(spark))
    with pytest.raises(KeyboardInterrupt), Scratch(spark, "test") as scratch:
        assert values(scratch.materialize(spark.range(2))) == [0, 1]
        raise KeyboardInterrupt
    assert get_file_mtimes(shared_folder(spark)) == mtimes_before


def test_shared_folder_setting_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(shared_folder(make_fake_session("local[4]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            shared_folder(make_fake_session(master))

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows, count_scanned_rows
from tillwatch.sources import batches, files, scratch
from tillwatch.sources.batches import BatchLog, MergeOnReadTable
from tillwatch.sources.published import PublishedTable
from tillwatch.sources.reports import read_optional_report, read_report, write_report
from tillwatch.sources.scratch import create_local_dataframe
from tillwatch.streaming.state import StateTable

SCHEMA = "key int, value string"


def pairs(spark, *rows):
    return create_local_dataframe(
        spark, [{"key": key, "value": value} for key, value in rows], SCHEMA
    )


def test_report_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "#note",
        "two\nlines",
        "a\r\nb",
        "cr\r",
        "null",
        "DÉPÔT",
    ]
    records = [
        {
            "text": text,
            "number": 0.1 * 10.0 ** (20 * n - 150),
            "id": 2**62 + n,
            "flag": n % 2 == 0,
        }
        for n, text in enumerate(texts)
    ]
    report_df = create_local_dataframe(
        spark, [*records, {}], "text string, number double, id bigint, flag boolean"
    )
    write_report(report_df, str(tmp_path), "odd")
    loaded_df = read_report(spark, str(tmp_path), "odd")
    assert loaded_df.dtypes == report_df.dtypes
    assert loaded_df.count() == report_df.count()
    assert loaded_df.orderBy("id").collect() == report_df.orderBy("id").collect()


def test_report_round_trips_random_special_characters(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [
        *"a ,\"\\#'\t\r\n",
        *map(chr, (0, 1, 0x1A, 0x85, 0xA0, 0x2028, 0xFEFF, 0x1F600)),
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3_000)
    ] + ["long," * 50_000]
    records = [
        {"first": text, "id": row_id, "last": text} for row_id, text in enumerate(texts)
    ]
    report_df = create_local_dataframe(
        spark, records, "first string, id int, last string"
    )
    assert (
        write_report(report_df, str(tmp_path), "odd").orderBy("id").collect()
        == report_df.collect()
    )


def test_partially_written_report_is_treated_as_missing(spark, tmp_path):
    pairs(spark, (1, "a")).write.csv(str(tmp_path / "cut"))
    assert read_optional_report(spark, str(tmp_path), "cut") is None
    with pytest.raises(FileNotFoundError, match="cut"):
        read_report(spark, str(tmp_path), "cut")


def test_batch_log_ignores_replayed_and_uncommitted_writes(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().collect() == []
    log.append(5, pairs(spark, (1, "first")))
    log.append(5, pairs(spark, (1, "replayed")))
    log.append(-2, pairs(spark, (2, "unfinished")))
    Path(tmp_path, log.folders()[-1], "_SUCCESS").unlink()
    assert not log.has(-2)
    log.append(-2, pairs(spark, (2, "second")))
    assert_same_rows(log.read(), [(1, "first"), (2, "second")])
    assert_same_rows(log.latest(before=-2), [(1, "first")])


def test_upsert_replaces_all_rows_for_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_OPEN_CHANGES", 2)
    table = MergeOnReadTable(spark, str(tmp_path / "table"), ["key"])
    table.replace(
        pairs(spark, (1, "base"), (1, "base too"), (2, "base"), (9, "untouched"))
    )
    table.upsert("a", pairs(spark, (1, "a"), (3, "a"), (3, "a too")))
    table.upsert("b", pairs(spark, (1, "b")))
    table.upsert("c", pairs(spark, (2, "c"), (1, "c")))
    reopened_table = MergeOnReadTable(spark, str(tmp_path / "table"), ["key"])
    assert_same_rows(
        reopened_table.current(),
        [(1, "c"), (2, "c"), (3, "a"), (3, "a too"), (9, "untouched")],
    )
    assert_same_rows(
        reopened_table.current(before="c", among=pairs(spark, (1, ""), (2, ""))),
        [(1, "b"), (2, "base")],
    )
    table.replace(pairs(spark, (4, "fresh")))
    assert_same_rows(reopened_table.current(), [(4, "fresh")])


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.temporary_tables(spark) as materialize:
        (data_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        path = Path(urlparse(data_file).path)
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_broadcast_hint_is_added_only_to_small_tables(
    spark, monkeypatch, tiny_broadcasts
):
    monkeypatch.setattr(scratch, "MAX_LOCAL_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 500)
    for row_count, expect_broadcast in ((10, True), (20, True), (100, False)):
        df = scratch.broadcast_if_small(spark.range(row_count))
        assert df.count() == row_count
        assert (
            "broadcast" in df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "table")
    table.publish(pairs(spark, (1, "good")), {"from": "first"})
    failing_df = spark.range(9).selectExpr(
        "int(id) AS key", "IF(id < 8, '', raise_error('failed for the test')) AS value"
    )
    with pytest.raises(Exception, match="failed for the test"):
        table.publish(failing_df)
    assert_same_rows(spark.read.parquet(table.path), [(1, "good")])
    assert PublishedTable(spark, str(tmp_path), "table").notes() == {"from": "first"}


def test_crash_during_version_swap_leaves_previous_version_readable(
    spark, tmp_path, monkeypatch
):
    table = PublishedTable(spark, str(tmp_path), "table")
    original_move = files.move
    table.publish(pairs(spark, (1, "old")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "move",
            lambda *args: 1 / 0 if args[-1] == table.path else original_move(*args),
        )
        table.publish(pairs(spark, (1, "lost")))
    reopened_table = PublishedTable(spark, str(tmp_path), "table")
    reopened_table.publish(reopened_table.read().union(pairs(spark, (2, "new"))))
    assert_same_rows(spark.read.parquet(table.path), [(1, "old"), (2, "new")])


def test_publish_deletes_only_versions_from_same_writer(spark, tmp_path):
    pairs(spark, (1, "of an earlier run")).write.parquet(str(tmp_path / "table"))
    table = PublishedTable(spark, str(tmp_path), "table")
    for version in range(3):
        table.publish(pairs(spark, (version, "own")))
    (retained_dir,) = (tmp_path / "_table.versions").iterdir()
    assert_same_rows(spark.read.parquet(str(retained_dir)), [(1, "of an earlier run")])


def test_state_lookup_for_few_keys_avoids_full_scan(spark, tmp_path):
    state = StateTable(spark, str(tmp_path / "state"), "key", SCHEMA)
    state.start(spark.range(600_000).selectExpr("int(id) AS key", "'opening' AS value"))
    state.update(
        0, spark.range(0, 600_000, 2).selectExpr("int(id) AS key", "'changed' AS value")
    )
    result_df = state.recall(pairs(spark, (7, ""), (400_000, ""), (-1, "")), 1)
    assert_same_rows(result_df, [(7, "opening"), (400_000, "changed")])
    assert 0 < count_scanned_rows(result_df) <= 50_000


def test_state_evicts_keys_and_deletes_superseded_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_OPEN_CHANGES", 3)
    state = StateTable(spark, str(tmp_path), "key", SCHEMA)
    for batch_id in range(10):
        expired_keys_df = pairs(spark, (batch_id - 2, "")).filter("key >= 0")
        state.update(
            batch_id,
            pairs(spark, (batch_id, "new"), (-1, str(batch_id))),
            forget=expired_keys_df,
        )
    assert_same_rows(state.rows(), [(-1, "9"), (8, "new"), (9, "new")])
    assert_same_rows(
        state.recall(pairs(spark, (-1, ""), (6, ""), (7, "")), 9),
        [(-1, "8"), (7, "new")],
    )
    change_log = BatchLog(spark, f"{tmp_path}/_changes")
    assert (
        len(change_log.folders()) <= 6
        and change_log.read().filter("key BETWEEN 0 AND 2").count() == 0
    )

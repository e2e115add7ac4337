import csv
import random
from pathlib import Path

import pytest

from tests.odd_rows import SPRING_TS, TEXTS, ONE_MICROSECOND
from tests.support import as_tuples, assert_same_rows, stopped_at
from wardline.sources import keyed_table, storage
from wardline.sources.exports import export_csv, read_csv, write_csv
from wardline.sources.keyed_table import REMOVED, KeyedTable
from wardline.sources.tables import collect_small, materialize, small_table


def test_csv_round_trip_is_exact(spark, output_dir):
    rng = random.Random(0)
    texts = [
        None,
        *TEXTS,
        *("".join(rng.choices('a ,"\\\r\n', k=5)) for _ in range(2_000)),
    ]
    rows = [
        (text, n, 1 / (n + 3), SPRING_TS + ONE_MICROSECOND, text)
        for n, text in enumerate(texts)
    ]
    rows.append((None,) * 5)
    df = small_table(spark, rows, "a string, n long, x double, at timestamp, z string")
    assert as_tuples(export_csv(df, output_dir, "odd")) == rows


def test_csv_output_is_readable_by_standard_parser(spark, output_dir):
    rows = [(text, text) for text in TEXTS]
    path = write_csv(small_table(spark, rows, "a string, b string"), output_dir, "odd")
    (file,) = Path(path).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert as_tuples(csv.reader(lines)) == [("a", "b"), *rows]


def test_read_csv_rejects_malformed_record(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("n,name\n1,a\nx,b\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "bad.csv"), "n long, name string").collect()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert files and all(shared_dir in file for file in files)


def test_scratch_folder_is_deleted_on_exit(spark):
    with storage.scratch_folder(spark) as scratch_dir:
        storage.write_bytes(spark, storage.subpath(scratch_dir, "note"), b"\x00\xff")
        assert (
            storage.read_bytes(spark, storage.subpath(scratch_dir, "note"))
            == b"\x00\xff"
        )
    assert storage.list_names(spark, scratch_dir) == []


def test_collect_small_enforces_row_limit(spark):
    assert len(collect_small(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_small(spark.range(4), 3, "rows")


def create_changes_df(spark, rows):
    return small_table(spark, rows, f"key long, value long, {REMOVED} boolean")


@pytest.fixture
def table(spark, output_dir) -> KeyedTable:
    schema = create_changes_df(spark, []).drop(REMOVED).schema
    return KeyedTable(spark, output_dir, schema, ["key"], snapshot_every=2)


def test_keyed_table_upserts_and_deletes_match_dict_reference(spark, table):
    rng, states = random.Random(1), [{}]
    for version in range(1, 7):
        rows = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *range(6)], 4)
        ]
        table.commit(version, create_changes_df(spark, rows))
        merged = states[-1] | {
            key: None if is_deleted else value for key, value, is_deleted in rows
        }
        states.append({key: value for key, value in merged.items() if value})
    for version, state in enumerate(states):
        assert_same_rows(table.read(as_of=version), state.items())
    keys_df = small_table(spark, [(None,), (1,), (2,), (9,)], "key long")
    expected = [
        (key, value) for key, value in states[-1].items() if key in (None, 1, 2)
    ]
    assert_same_rows(table.look_up(keys_df), expected)


def test_failed_commit_is_not_visible_and_can_be_retried(spark, table):
    table.commit(1, create_changes_df(spark, [(1, 10, False)]))
    with stopped_at(keyed_table, "write_parquet"):
        table.commit(2, create_changes_df(spark, [(1, 20, False), (2, 20, False)]))
    assert_same_rows(table.read(), [(1, 10)])
    table.commit(2, create_changes_df(spark, [(3, 30, False)]))
    assert_same_rows(table.read(), [(1, 10), (3, 30)])
    with pytest.raises(ValueError, match="not newer"):
        table.commit(2, create_changes_df(spark, []))

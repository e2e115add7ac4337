"""Test that a merge avoids shuffling most unchanged rows, even when changed keys are scattered."""

from functools import partial

from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows
from tests.traffic import sum_stage_metric
from wardline.sources import sieve
from wardline.sources.keyed_table import KeyedTable


def test_scattered_upserts_shuffle_few_stored_rows(spark, output_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    initial_df = session.range(30_000).withColumn("value", lit(1))
    changes_df = session.range(0, 30_000, 100).withColumn("value", lit(2))
    table = KeyedTable(session, output_dir, initial_df.schema, ["id"])
    table.commit(1, initial_df)
    table.commit(2, changes_df)

    def count_shuffled_records(read_fn, expected) -> int:
        return sum_stage_metric(
            session,
            "shuffleWriteRecords",
            lambda: assert_same_rows(read_fn(), expected),
        )

    expected_rows = [(n, 1 if n % 100 else 2) for n in range(30_000)]
    assert count_shuffled_records(table.read, expected_rows) < 6_000
    assert (
        count_shuffled_records(partial(table.look_up, changes_df), expected_rows[::100])
        < 6_000
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    stored_df = spark.range(-3_000, 3_000).selectExpr(
        "nullif(id, 0) AS key", "id % 10 = 0 AS is_due"
    )
    keys_df = stored_df.where("is_due").select(col("key").cast("int"))
    for n_words in (sieve.MAX_WORDS, 20):
        monkeypatch.setattr(sieve, "MAX_WORDS", n_words)
        assert (
            stored_df.where(sieve.bloom_filter_condition(keys_df, "key"))
            .where("is_due")
            .count()
            == 600
        )
    assert (
        stored_df.where(~sieve.bloom_filter_condition(keys_df.limit(0), "key")).count()
        == 6_000
    )

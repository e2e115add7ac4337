"""Test the skew handling and query plan properties that let jobs scale to large tables."""

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.odd_rows import AUTUMN_TS, SPRING_TS, WINTER_TS
from tests.support import assert_same_rows, read_rows, run_reference_query, write_rows
from wardline.model.preprocessor import Preprocessor
from wardline.operators import cleaning
from wardline.operators.features import feature_table
from wardline.operators.joins import find_hot_keys, join_lookup
from wardline.operators.running import running_totals
from wardline.plans import audits, checks, incremental, insights, stages
from wardline.sources.schemas import COHORT, DIAGNOSES, ENCOUNTERS, PATIENTS, TREATMENTS
from wardline.sources.tables import read_raw_tables, read_table, small_table


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def skewed_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample plus a hot-key patient with near-duplicate encounters and a late update."""
    directory = tmp_path_factory.mktemp("skewed")
    encounter_ids = range(6_000)
    extra_rows = {
        PATIENTS: [
            (7, "[70-80)", "Male", "Other", SPRING_TS),
            (7, "[60-70)", "Male", "?", WINTER_TS),
        ],
        ENCOUNTERS: [
            (n, 7, 3, 0, 0, 1, n % 2, SPRING_TS, SPRING_TS) for n in encounter_ids
        ],
        TREATMENTS: [
            (n, 9, 9, 1, "Up", "Ch", "Yes", SPRING_TS if n % 3 else AUTUMN_TS)
            for n in encounter_ids
        ],
        DIAGNOSES: [(5, 1 + n % 4, str(n), SPRING_TS) for n in encounter_ids],
    }
    for table, rows in extra_rows.items():
        write_rows(directory, table, read_rows(sample_dir, table) + rows)
    return str(directory)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def max_partition_fraction(df) -> float:
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def skewed_rows(spark):
    """Return a DataFrame whose key is 7 in a third of the rows and null in a sixth."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id"))
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(as_if_large, how):
    df = skewed_rows(as_if_large)
    lookup_df = as_if_large.range(0, 30_000, 7).select(col("id").alias("key"), lit("x"))
    hot_keys = find_hot_keys(df, "key")
    assert hot_keys == pytest.approx({7: 1 / 3, None: 1 / 6}, abs=0.08)
    joined_df = join_lookup(df, lookup_df, "key", hot_keys, how, salt_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize(
    "job",
    [
        stages.build_feature_table,
        checks.rule_predictions,
        audits.audit_dropped_encounters,
        insights.list_duplicate_features,
        incremental.refresh_features_incrementally,
    ],
)
def test_jobs_match_reference_on_skewed_data(as_if_large, skewed_dir, job):
    assert_same_rows(
        job(as_if_large, skewed_dir), run_reference_query(skewed_dir, job.__name__)
    )


def test_hot_patient_key_is_spread_across_partitions(as_if_large, skewed_dir):
    assert (
        max_partition_fraction(feature_table(read_raw_tables(as_if_large, skewed_dir)))
        < 0.15
    )


def test_running_totals_spread_large_group_across_partitions(as_if_large, monkeypatch):
    monkeypatch.setattr("wardline.operators.running.BLOCK_BITS", 4)
    rows = [("big", n, n % 5) for n in range(5_000)] + [("small", 0, 3)]
    df = small_table(as_if_large, rows[::-1], "name string, place long, amount long")
    totals_df = running_totals(df, ["name"], col("place"), ["amount"])
    cumulative_sums = accumulate(n % 5 for n in range(5_000))
    expected_big_group = [
        (*row, running_total, 10_000)
        for row, running_total in zip(rows, cumulative_sums)
    ]
    assert_same_rows(totals_df, [*expected_big_group, ("small", 0, 3, 3, 3)])
    assert max_partition_fraction(totals_df) < 0.12


def test_feature_table_plan_has_five_shuffles_and_no_python_udfs(
    as_if_large, sample_dir, plan_of
):
    plan = plan_of(feature_table(read_raw_tables(as_if_large, sample_dir)))
    assert count_plan_operators(plan, "Exchange") == 5
    assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop|loaded_at", plan)
    assert "LessThanOrEqual(diag_seq,3)" in plan


def test_pivot_partially_aggregates_before_single_shuffle(
    as_if_large, sample_dir, plan_of
):
    plan = plan_of(
        cleaning.pivot_diagnoses(read_table(as_if_large, sample_dir, DIAGNOSES))
    )
    assert count_plan_operators(plan, "Exchange") == 1
    assert "partial_min" in plan


def test_patients_per_diagnosis_shuffles_diagnoses_once(
    as_if_large, sample_dir, plan_of
):
    plan = plan_of(audits.approx_patients_per_diagnosis(as_if_large, sample_dir))
    assert len(re.findall(r"Location: .*diagnoses", plan)) == 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(
            "diag_" in columns and "encounter_id" in columns
            for columns in shuffle_inputs
        )
        == 1
    )


def test_rule_metrics_reads_only_join_keys_from_lookup_tables(
    as_if_large, sample_dir, plan_of
):
    plan = plan_of(checks.rule_metrics(as_if_large, sample_dir))
    assert "ReadSchema: struct<patient_nbr:bigint>" in plan
    assert "ReadSchema: struct<encounter_id:bigint>" in plan


def test_salting_preserves_column_pruning(as_if_large, skewed_dir, plan_of):
    plan = plan_of(checks.check_nulls(as_if_large, skewed_dir))
    assert "_salt" in plan
    assert not re.search("insulin|diag_code", plan)


def test_encoding_requires_no_shuffle(as_if_large, sample_dir, plan_of):
    cohort_df = read_table(as_if_large, sample_dir, COHORT)
    plan = plan_of(Preprocessor.load(as_if_large, sample_dir).encode(cohort_df))
    assert count_plan_operators(plan, "Exchange") == 0

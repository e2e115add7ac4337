"""Stratified random splits of exact sizes, without shuffling or sorting the rows.

Each row gets a seeded hash of its id. Within a class, the lowest hashes form the first split, the
next lowest the second, and so on. A few histogram passes find the hashes at the split boundaries;
after that, a row's split is a column expression of its own id and label.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from wardline.functions.numbers import to_indicator, sum_where

CLASSES = (0, 1)

# Each histogram pass resolves this many more of a boundary hash's 64 bits.
BITS_PER_PASS = 11

COPIES_PER_TASK = 10_000

ClassSizes = Mapping[int, int]


@dataclass(frozen=True)
class SplitAssignment:
    """`column` evaluates to each row's split; `sizes` holds each split's row counts by class."""

    column: Column
    sizes: Mapping[object, ClassSizes]

    def size(self, split: object) -> int:
        return sum(self.sizes[split].values())


def allocate_class_counts(class_sizes: ClassSizes, fraction: float) -> dict[int, int]:
    """Return per-class row counts that sum to `fraction` of all rows, rounded up.

    Uses the largest remainder method: each class gets its quota rounded down, and leftover rows
    go to the classes with the largest remainders. Ties go to the lower label.
    """
    if not 0 < fraction < 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {fraction}")
    total = sum(class_sizes.values())
    sample_size = math.ceil(total * Fraction(str(fraction)))
    quotas = {
        label: Fraction(sample_size * n, total or 1) for label, n in class_sizes.items()
    }
    counts = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (counts[label] - quotas[label], label)
    )
    for label in by_remainder[: sample_size - sum(counts.values())]:
        counts[label] += 1
    return counts


def hold_out(
    rows: DataFrame,
    id_column: str,
    target: str,
    fractions: Mapping[str, float],
    seed: int,
) -> SplitAssignment:
    """Assign stratified holdout splits, each a fraction of the remaining rows; the rest is 'train'.

    `rows` must be unique by `id_column` and have a `target` of 0 or 1. Adding a split doesn't
    change those before it.
    """

    def get_split_sizes(remaining: ClassSizes) -> dict[object, ClassSizes]:
        sizes = {}
        for name, fraction in fractions.items():
            sizes[name] = allocate_class_counts(remaining, fraction)
            remaining = {
                label: n - sizes[name][label] for label, n in remaining.items()
            }
        return sizes | {"train": remaining}

    return _assign_splits(rows, id_column, col(target), get_split_sizes, seed)


def stratified_folds(
    rows: DataFrame, id_column: str, target: str, n_folds: int, seed: int
) -> SplitAssignment:
    """Distribute each class evenly across folds 1 to `n_folds`; lower folds get the extra rows."""

    def get_split_sizes(class_sizes: ClassSizes) -> dict[object, ClassSizes]:
        return {
            fold: {
                label: (n + n_folds - fold) // n_folds
                for label, n in class_sizes.items()
            }
            for fold in range(1, n_folds + 1)
        }

    return _assign_splits(rows, id_column, col(target), get_split_sizes, seed)


def patient_overlap(rows: DataFrame) -> DataFrame:
    """Count rows and patients per `split`, in total and for patients present in both splits."""
    splits = ("train", "test")
    per_patient = rows.groupBy("patient_nbr").agg(
        *(count_if(col("split") == name).alias(name) for name in splits)
    )
    has_id = isnotnull("patient_nbr")
    in_both = has_id & (least(*splits) > 0)
    return (
        per_patient.unpivot(
            [has_id.alias("known"), in_both.alias("shared")], splits, "split", "n"
        )
        .where(col("n") > 0)
        .groupBy("split")
        .agg(
            F.sum("n").alias("n_rows"),
            count_if("known").alias("n_patients"),
            sum_where(col("shared"), col("n")).alias("n_shared_rows"),
            count_if("shared").alias("n_shared_patients"),
        )
    )


def with_row_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a 64-bit surrogate key that is independent of row order and partitioning.

    The key hashes a row's values and its index among identical rows. Duplicates are counted and
    then expanded again in bounded chunks, so no single task has to number all copies of a row.
    """
    row_structs = rows.select(struct("*").alias("row"))
    row_counts = row_structs.groupBy("row").agg(count("*").alias("copies"))
    chunk_starts = sequence(lit(1), col("copies"), lit(COPIES_PER_TASK))
    chunks = row_counts.withColumn("first", explode(chunk_starts)).repartition(
        "row", "first"
    )
    chunk_end = least(col("first") + COPIES_PER_TASK - 1, col("copies"))
    numbered = chunks.select("row", explode(sequence("first", chunk_end)).alias("copy"))
    return numbered.select("row.*", xxhash64(to_json("row"), "copy").alias(id_column))


@dataclass(frozen=True)
class _Boundary:
    """A split boundary: the `rank`-th smallest of a class's `n` hashes in [`low`, `high`]."""

    label: int
    rank: int
    n: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrowed(
        self, histogram: Sequence[tuple[int, int, int]], shift: int
    ) -> "_Boundary":
        """Narrow the range to one bucket of a sorted (label, bucket, count) histogram."""
        rank = self.rank
        for label, bucket, n in histogram:
            if label == self.label and self.low <= bucket << shift <= self.high:
                if rank <= n:
                    return _Boundary(
                        label, rank, n, bucket << shift, ((bucket + 1) << shift) - 1
                    )
                rank -= n
        raise RuntimeError("The rows changed while they were being split")

    def contains(self, target: Column, row_hash: Column) -> Column:
        return (target == self.label) & row_hash.between(self.low, self.high)


def _assign_splits(
    rows: DataFrame,
    id_column: str,
    target: Column,
    get_split_sizes: Callable[[ClassSizes], Mapping[object, ClassSizes]],
    seed: int,
) -> SplitAssignment:
    # xxhash64 is one-to-one on 64-bit integers, so distinct ids never collide.
    row_hash = xxhash64(lit(seed), id_column)

    def collect_histogram(df: DataFrame, shift: int) -> list[tuple[int, int, int]]:
        bucket_counts = df.groupBy(target, shiftright(row_hash, shift)).count()
        return sorted(map(tuple, bucket_counts.collect()))

    shift = 64 - BITS_PER_PASS
    histogram = collect_histogram(rows, shift)
    class_sizes = {
        label: sum(n for cls, _, n in histogram if cls == label) for label in CLASSES
    }
    sizes = get_split_sizes(class_sizes)

    # Each boundary is the first hash after a split. Boundaries past a class's last row are skipped.
    boundaries = [
        _Boundary(label, offset + 1, n).narrowed(histogram, shift)
        for label, n in class_sizes.items()
        for offset in accumulate(split[label] for split in sizes.values())
        if offset < n
    ]
    while boundaries and shift > 0:
        few_candidates = all(boundary.n <= 2**BITS_PER_PASS for boundary in boundaries)
        shift = 0 if few_candidates else max(shift - BITS_PER_PASS, 0)
        in_range = (
            sum(
                to_indicator(boundary.contains(target, row_hash))
                for boundary in boundaries
            )
            > 0
        )
        histogram = collect_histogram(rows.where(in_range), shift)
        boundaries = [boundary.narrowed(histogram, shift) for boundary in boundaries]

    split_index = lit(0)
    for boundary in boundaries:
        split_index += to_indicator(
            (target == boundary.label) & (row_hash >= boundary.low)
        )
    return SplitAssignment(get(lit(list(sizes)), split_index), sizes)

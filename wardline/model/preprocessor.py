"""Encode a dataset's columns as model features, each identified by an index called a slot.

A numeric column is imputed and scaled into a single slot. A text column is one-hot encoded with
one slot per category; an unseen category is encoded as all zeros.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from wardline.functions.numbers import nan_to_null, to_indicator
from wardline.functions.text import fill_empty, translate
from wardline.model import statistics
from wardline.operators.joins import find_hot_keys, join_lookup
from wardline.session import run_concurrently
from wardline.sources.schemas import (
    SAVED_CATEGORIES,
    SAVED_SCALING,
    quoted,
    require_columns,
)
from wardline.sources.tables import (
    collect_small,
    materialize,
    read_table,
    small_table,
    write_table,
)

# Total size limit for broadcast vocabularies; those that don't fit use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ENTRY = 64

MAX_INPUT_COLUMNS = 10_000
CATEGORIES_PER_SAVED_ROW = 10_000

_NUMERIC_TYPES = (NumericType, BooleanType)
_ENTRY_SCHEMA = "struct<column_name: string, slot: int, value: double>"


class NumericInput(NamedTuple):
    name: str
    slot: int
    fill: float
    center: float
    spread: float

    def filled(self) -> Column:
        return coalesce(nan_to_null(col(quoted(self.name))), lit(self.fill))

    def scaled(self) -> Column:
        return (self.filled() - self.center) / (self.spread or 1.0)


class TextInput(NamedTuple):
    name: str
    first_slot: int
    fill: str
    n_categories: int
    n_bytes: int

    def filled(self) -> Column:
        return fill_empty(col(quoted(self.name)).cast("string"), self.fill)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation, scaling and encoding parameters for each input column.

    `vocabulary` maps each `column_name` and `category` to a `slot`. Free text can make it as
    large as the data, so it is kept as a DataFrame.
    """

    numeric: Sequence[NumericInput]
    text: Sequence[TextInput]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Preprocessor":
        """Fit on all rows, treating numbers and booleans as numeric and other types as text.

        Slots are assigned to numeric columns first, then text columns, each in the given order.
        Every category gets a slot, however rare. Columns with only missing values get no slot.
        """
        schema = rows.select(*map(quoted, columns)).schema
        numeric_cols = [
            field.name for field in schema if isinstance(field.dataType, _NUMERIC_TYPES)
        ]
        text_cols = [name for name in schema.names if name not in numeric_cols]
        numeric, (text, categories) = run_concurrently(
            rows.sparkSession,
            [
                partial(_fit_numeric, rows, numeric_cols),
                partial(_fit_text, rows, text_cols),
            ],
        )
        text = [
            column._replace(first_slot=len(numeric) + column.first_slot)
            for column in text
        ]
        slot = _lookup_input_attribute(text, "first_slot") + col("category_no")
        vocabulary = categories.select(
            "column_name", "category", slot.cast("int").alias("slot")
        )
        return cls(numeric, text, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        """Load the saved_scaling and saved_categories tables from `folder`."""
        numeric, (text, vocabulary) = run_concurrently(
            spark,
            [partial(_load_numeric, spark, folder), partial(load_text, spark, folder)],
        )
        return cls(numeric, text, vocabulary)

    def save(self, folder: str) -> None:
        """Overwrite the two tables that `load` reads. Large vocabularies span multiple rows."""
        spark = self.vocabulary.sparkSession
        category_no = col("slot") - _lookup_input_attribute(self.text, "first_slot")
        categories = (
            self.vocabulary.groupBy(
                "column_name", floor(category_no / CATEGORIES_PER_SAVED_ROW)
            )
            .agg(
                F.min("slot").alias("first_slot"),
                _lookup_input_attribute(self.text, "fill").cast("string").alias("fill"),
                sort_array(collect_list(struct("slot", "category"))).alias("run"),
            )
            .select(
                "column_name",
                "first_slot",
                "fill",
                col("run.category").alias("categories"),
            )
        )
        scaling_df = small_table(spark, self.numeric, SAVED_SCALING.schema)
        tables = {SAVED_SCALING.name: scaling_df, SAVED_CATEGORIES.name: categories}
        run_concurrently(
            spark,
            (partial(write_table, df, folder, name) for name, df in tables.items()),
        )

    @property
    def columns(self) -> list[str]:
        """The input column names, with numeric columns first."""
        return [column.name for column in (*self.numeric, *self.text)]

    @property
    def number_slots(self) -> list[int]:
        return [column.slot for column in self.numeric]

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        ends = [column.first_slot + column.n_categories for column in self.text]
        return max([0, *ends, *(slot + 1 for slot in self.number_slots)])

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute missing values in the input columns, without scaling or encoding."""
        require_columns(rows.columns, self.columns, "The data set")
        return rows.withColumns(
            {column.name: column.filled() for column in (*self.numeric, *self.text)}
        )

    def encode(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Scale numeric inputs and replace each text value with its slot, or null if unseen.

        Hot keys can't be detected on a stream, so pass a representative static DataFrame as `like`.
        """
        require_columns(rows.columns, self.columns, "The data set")
        broadcast_cols = _select_broadcastable_columns(self.text)
        encoded_df = (
            self._look_up_together(rows, broadcast_cols) if broadcast_cols else rows
        )
        for column in self.text:
            if column not in broadcast_cols:
                encoded_df = self._look_up(
                    encoded_df, column, source=rows if like is None else like
                )
        return encoded_df.withColumns(
            {column.name: column.scaled() for column in self.numeric}
        )

    def network_inputs(self) -> dict[str, Column]:
        """Return the encoded columns in order, keyed by aliases that are safe for Python UDFs."""
        return {f"_input_{i}": col(quoted(name)) for i, name in enumerate(self.columns)}

    def count_unseen(self) -> Column:
        """Count the text columns with an unseen category in each encoded row."""
        return sum(
            (to_indicator(isnull(quoted(column.name))) for column in self.text), lit(0)
        )

    def entries(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Encode rows as sparse matrix entries: a `slot` and `value` per row and input column."""
        cells = [
            (column.name, lit(column.slot), quoted(column.name))
            for column in self.numeric
        ]
        cells += [(column.name, quoted(column.name), lit(1.0)) for column in self.text]
        entries = (
            struct(lit(name), slot, value).cast(_ENTRY_SCHEMA)
            for name, slot, value in cells
        )
        entry_array = array(*entries).cast(f"array<{_ENTRY_SCHEMA}>")
        return (
            self.encode(rows)
            .select(row_id, inline(entry_array))
            .where(isnotnull("slot"))
        )

    def _look_up_together(
        self, rows: DataFrame, columns: Sequence[TextInput]
    ) -> DataFrame:
        """Map categories to slots, prefixing join keys so that all columns share one broadcast."""
        prefixes = {column.name: f"{i} " for i, column in enumerate(columns)}
        lookup_key = concat(translate("column_name", prefixes), "category").alias(
            "_key"
        )
        lookup_df = broadcast(
            self.vocabulary.select(lookup_key, col("slot").alias("_slot")).dropna()
        )
        for column in columns:
            join_key = concat(lit(prefixes[column.name]), column.filled()).alias("_key")
            rows = _with_slot(
                rows.select("*", join_key).join(lookup_df, "_key", "left"), column
            )
        return rows

    def _look_up(
        self, rows: DataFrame, column: TextInput, source: DataFrame
    ) -> DataFrame:
        """Map one column's categories to slots, detecting hot keys in the unencoded `source`."""
        lookup_df = self.vocabulary.where(col("column_name") == column.name)
        lookup_df = lookup_df.selectExpr("category AS _key", "slot AS _slot")
        join_key = column.filled().alias("_key")
        hot_keys = find_hot_keys(source.select(join_key), "_key")
        joined_df = join_lookup(
            rows.select("*", join_key), lookup_df, "_key", hot_keys, "left", salt_by="*"
        )
        return _with_slot(joined_df, column)


def load_text(spark: SparkSession, folder: str) -> tuple[list[TextInput], DataFrame]:
    """Load the text inputs and vocabulary of a saved preprocessor."""
    has_duplicates = F.size(array_distinct("categories")) < F.size("categories")
    error_msg = format_string(
        "The saved categories of %s are not distinct", "column_name"
    )
    categories = when(has_duplicates, raise_error(error_msg)).otherwise(
        col("categories")
    )
    vocabulary = (
        read_table(spark, folder, SAVED_CATEGORIES)
        .select("*", posexplode_outer(categories).alias("position", "category"))
        .withColumn("slot", col("first_slot") + col("position"))
    )
    stats = vocabulary.groupBy("column_name").agg(
        F.min("first_slot"), F.min("fill"), *_vocabulary_size()
    )
    text = map(
        TextInput._make, collect_small(stats, MAX_INPUT_COLUMNS, "saved text columns")
    )
    return (
        sorted(text, key=lambda column: column.first_slot),
        vocabulary.select("column_name", "category", "slot").dropna(),
    )


def find_unseen_categories(
    rows: DataFrame, columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return out-of-vocabulary categories with their row count and `share` of all rows."""
    return (
        statistics.category_counts(rows, columns)
        .join(vocabulary, ["column_name", "category"], "left_anti")
        .withColumn("share", col("n") / rows.agg(count("*")).scalar())
    )


def _fit_numeric(rows: DataFrame, names: Sequence[str]) -> list[NumericInput]:
    if not names:
        return []
    stats = statistics.numeric_statistics(rows, names).dropna().collect()
    stats.sort(key=lambda row: names.index(row.column_name))
    return [
        NumericInput(row.column_name, slot, row.median, row.mean, row.std)
        for slot, row in enumerate(stats)
    ]


def _fit_text(
    rows: DataFrame, names: Sequence[str]
) -> tuple[list[TextInput], DataFrame]:
    """Return the fitted text inputs, with slots starting at 0, and their indexed categories."""
    if not names:
        schema = "column_name string, category string, category_no int"
        return [], small_table(rows.sparkSession, [], schema)
    categories = materialize(
        statistics.index_categories(statistics.category_counts(rows, names))
    )
    stats = categories.groupBy("column_name").agg(
        statistics.most_frequent("category"), *_vocabulary_size()
    )
    text, first_slot = [], 0
    for name, fill, size, n_bytes in sorted(
        stats.collect(), key=lambda row: names.index(row[0])
    ):
        text.append(TextInput(name, first_slot, fill, size, n_bytes))
        first_slot += size
    return text, categories


def _load_numeric(spark: SparkSession, folder: str) -> list[NumericInput]:
    scaling_df = read_table(spark, folder, SAVED_SCALING)
    scaling_rows = collect_small(scaling_df, MAX_INPUT_COLUMNS, "saved numeric columns")
    return sorted(map(NumericInput._make, scaling_rows), key=lambda column: column.slot)


def _vocabulary_size() -> tuple[Column, Column]:
    """Return aggregates for the category count and the estimated broadcast size in bytes."""
    length = coalesce(octet_length("category"), lit(0))
    return count("category"), F.sum(length + BYTES_PER_ENTRY)


def _lookup_input_attribute(columns: Sequence[TextInput], attribute: str) -> Column:
    """Map each row's `column_name` to the given attribute of the matching text input."""
    return translate(
        "column_name", {column.name: getattr(column, attribute) for column in columns}
    )


def _with_slot(joined_df: DataFrame, column: TextInput) -> DataFrame:
    return joined_df.withColumn(column.name, col("_slot")).drop("_key", "_slot")


def _select_broadcastable_columns(columns: Sequence[TextInput]) -> list[TextInput]:
    selected, total_bytes = [], 0
    for column in sorted(columns, key=lambda column: column.n_bytes):
        total_bytes += column.n_bytes
        if total_bytes <= MAX_BROADCAST_BYTES:
            selected.append(column)
    return selected

"""A modelling dataset: a DataFrame with designated row ID, target and input columns."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.operators.split import CLASSES, with_row_ids
from wardline.sources.schemas import COHORT, ID_COLUMNS, quoted, require_columns
from wardline.sources.tables import materialize, read_table


@dataclass(frozen=True)
class DataSet:
    """Dataset where `row_id` names a unique integer column and `target` names the label column."""

    rows: DataFrame
    row_id: str
    target: str
    inputs: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, target: str = "target", key: str | None = None
    ) -> "DataSet":
        """Create a dataset that uses every column except the target and IDs as an input.

        Pass `key` only if it is known to be unique; if omitted, row IDs are generated.
        """
        inputs = input_columns(df, target, key)
        df = df.withColumn(target, col(quoted(target)).cast("bigint"))
        if key is None:
            key = "_row_id"
            df = with_row_ids(df, key)
        return cls(df, quoted(key), quoted(target), inputs)

    def where(self, condition: Column) -> "DataSet":
        return replace(self, rows=self.rows.where(condition))

    def labelled(self) -> "DataSet":
        """Filter to rows whose target is one of the two classes."""
        return self.where(col(self.target).isin(*CLASSES))

    def stored(self) -> "DataSet":
        """Materialize the rows in columnar form to avoid rereading an expensive source."""
        return replace(self, rows=materialize(self.rows))


def input_columns(
    df: DataFrame, target: str, key: str | None = None
) -> tuple[str, ...]:
    """Return all columns except the IDs, target and key. The target and any key must exist."""
    require_columns(df.columns, filter(None, [target, key]), "The data set")
    excluded = {name.lower() for name in (*ID_COLUMNS, target, key) if name}
    return tuple(name for name in df.columns if name.lower() not in excluded)


def read_cohort(spark: SparkSession, data_dir: str) -> DataSet:
    """Read the cohort table (one row per encounter) as a modelling dataset."""
    return DataSet.of(read_table(spark, data_dir, COHORT), key="encounter_id")

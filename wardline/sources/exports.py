"""Read and write CSV and JSON files for data exchange outside Spark."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from wardline.sources.schemas import quoted
from wardline.sources.storage import subpath

# RFC 4180: quotes are escaped by doubling, and there is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Higher compression levels are several times slower and save little extra space.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}

# Multiline CSV files aren't splittable (one task reads each file), so keep them small.
ROWS_PER_CSV_FILE = 1_000_000

# Missing-value markers used by spreadsheets, statistical software and C libraries.
NA_VALUES = (
    *("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TYPES_BY_WIDTH = ("bigint", "double", "string")


def write_csv(
    rows: DataFrame, folder: str, name: str, compression: str = "none"
) -> str:
    """Overwrite the CSV folder `<name>.csv` inside `folder`, and return its path.

    Values are preserved: null is an empty field, an empty string is `""`, and whitespace is kept.
    """
    path = subpath(folder, f"{name}.csv")
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
    writer.options(**_CSV_OPTIONS, **_FAST_GZIP, lineSep="\n").csv(
        path, compression=compression
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with headers, failing on records that don't match the schema.

    Without a schema, all columns are strings. Files are splittable only if `line_breaks` is False.
    """
    # Spark reads both empty fields and strings equal to `nullValue` as null. The default is the
    # empty string, so use a sentinel that can't occur in the data to distinguish `""` from null.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=line_breaks
    )
    strict_reader = reader.options(mode="FAILFAST", enforceSchema=False)
    return strict_reader.csv(path, schema=schema)


def read_data_set(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = True,
    missing_values: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Read CSV from any tool, treating empty fields and `missing_values` as null.

    Quoted and unquoted fields are treated alike. Columns not in `schema` are inferred as numeric
    if all their non-null values are decimal numbers, and as strings otherwise. Inference takes an
    extra pass over the data, and converts a column with only codes such as '007' to numbers.
    """
    raw_df = read_csv(spark, path, line_breaks=line_breaks)
    raw_cols = {name: F.col(quoted(name)) for name in raw_df.columns}
    cleaned_cols = {
        name: when(~col.isin("", *missing_values), col)
        for name, col in raw_cols.items()
    }
    declared_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or []
    )
    types = {field.name.lower(): field.dataType for field in declared_schema}
    if untyped_cols := [name for name in cleaned_cols if name.lower() not in types]:
        type_indices = raw_df.agg(
            *(F.max(_narrowest_type_index(cleaned_cols[name])) for name in untyped_cols)
        ).first()
        types |= {
            name.lower(): _TYPES_BY_WIDTH[index or 0]
            for name, index in zip(untyped_cols, type_indices)
        }
    return raw_df.withColumns(
        {name: cleaned_cols[name].cast(types[name.lower()]) for name in cleaned_cols}
    )


def _narrowest_type_index(col: Column) -> Column:
    """Return the index in `_TYPES_BY_WIDTH` of the narrowest type that can hold each value."""
    is_integer = col.isNull() | (
        ~col.contains(".") & col.try_cast("bigint").isNotNull()
    )
    return when(~col.rlike(_NUMBER_PATTERN), 2).when(is_integer, 0).otherwise(1)


def export_csv(
    rows: DataFrame, folder: str, name: str, compression: str = "none"
) -> DataFrame:
    """Write `rows` as CSV and read the files back with the same schema."""
    return read_csv(
        rows.sparkSession, write_csv(rows, folder, name, compression), rows.schema
    )


def export_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the JSON Lines folder `<name>.json` inside `folder`, and read it back."""
    path = subpath(folder, f"{name}.json")
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)

"""Validate the lines of landed CSV files against their feed's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from wardline.functions.csv_fields import (
    is_boolean,
    is_decimal,
    parse_integer,
    split_fields,
)
from wardline.functions.text import translate
from wardline.sources.schemas import BIGINT, RAW_TABLES, Table

LOADED = "loaded"

FEED_COLUMNS = {table.name: table.data_columns for table in RAW_TABLES}
_INTEGER_POSITIONS = {
    table.name: [
        i for i, name in enumerate(table.data_columns) if table.types[name] == BIGINT
    ]
    for table in RAW_TABLES
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split each line into `fields` and add a validation `status`.

    Line 1 is a 'header'. Other lines are 'loaded', or rejected with the first error that applies:
    'unknown_feed', 'bad_quotes', 'bad_field_count', 'bad_number'.
    """

    def is_bad_number(position: Column) -> Column:
        field = get("fields", position)
        return (field != "") & parse_integer(field).isNull()

    status = (
        when(is_header(), "header")
        .when(isnull("_width"), "unknown_feed")
        .when(isnull("fields"), "bad_quotes")
        .when(size("fields") != col("_width"), "bad_field_count")
        .when(
            exists(translate("feed", _INTEGER_POSITIONS), is_bad_number), "bad_number"
        )
        .otherwise(LOADED)
    )
    return _with_fields(lines).withColumn("status", status).drop("_width")


def is_header() -> Column:
    return col("line_no") <= 1


def is_rejected() -> Column:
    """Return a condition matching validated lines that should be quarantined."""
    return ~col("status").isin("header", LOADED)


def parse_valid_lines(validated_df: DataFrame, table: Table) -> DataFrame:
    """Parse a feed's valid lines into its raw table schema, plus `file_id` and `line_no`.

    Empty fields become null. Files contain no timestamps, so only the landing time is available.
    """
    feed_df = validated_df.where(
        (col("feed") == table.name) & (col("status") == LOADED)
    )
    values = {
        name: nullif(get("fields", position), lit("")).cast(table.types[name])
        for position, name in enumerate(table.data_columns)
    }
    timestamps = {
        "loaded_at": col("landed_at"),
        "discharged_at": lit(None).cast("timestamp"),
    }
    return feed_df.withColumns(values | timestamps).select(
        *table.types, "file_id", "line_no"
    )


def count_lines_per_file(validated_df: DataFrame) -> DataFrame:
    """Count loaded and rejected lines per file, including header-only files."""
    return validated_df.groupBy("file_id", "feed").agg(
        count_if(col("status") == LOADED).alias("n_loaded"),
        count_if(is_rejected()).alias("n_rejected"),
        F.min(when(is_rejected(), col("line_no"))).alias("first_bad_line"),
    )


def detect_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Uses every line with the expected field count rather than sampling the first few.
    """
    valid_fields = when(size("fields") == col("_width"), col("fields"))
    fields = _with_fields(lines.where(~is_header())).select(
        "file_id", "feed", posexplode(valid_fields).alias("position", "field")
    )
    field = col("field")
    field_type = (
        when(field == "", "empty")
        .when(parse_integer(field).isNotNull(), "integer")
        .when(is_decimal(field), "decimal")
        .when(is_boolean(field), "boolean")
        .otherwise("string")
    )
    n_values = count_if(col("kind") != "empty")

    def all_match_types(*type_names: str) -> Column:
        return count_if(col("kind").isin(*type_names)) == n_values

    detected_type = (
        when(n_values == 0, "empty")
        .when(all_match_types("integer"), "integer")
        .when(all_match_types("integer", "decimal"), "decimal")
        .when(all_match_types("boolean"), "boolean")
        .otherwise("string")
    )
    column_name = get(translate("feed", FEED_COLUMNS), "position")
    return (
        fields.withColumn("kind", field_type)
        .groupBy("file_id", "feed", "position")
        .agg(n_values.alias("n_values"), detected_type.alias("detected_type"))
        .select(
            "file_id",
            "feed",
            column_name.alias("column_name"),
            "n_values",
            "detected_type",
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    n_columns = translate(
        "feed", {feed: len(columns) for feed, columns in FEED_COLUMNS.items()}
    )
    return lines.withColumns({"fields": split_fields(col("line")), "_width": n_columns})

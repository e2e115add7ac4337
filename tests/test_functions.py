import csv
import itertools
import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows
from wardline.functions import clinical, confusion, numbers, text
from wardline.functions.csv_fields import split_fields
from wardline.operators import checks
from wardline.operators.decisions import THRESHOLD_RATES
from wardline.sources.tables import small_table


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            partial(text.clean_category, default="none"),
            {
                " Male": "Male",
                "a b\n": "a b",
                "\xa0z": "z",
                "?": "?",
                "\u200b": "\u200b",
            }
            | dict.fromkeys(["", "  ", "\t", "\u3000\x85", None], "none"),
        ),
        (
            text.yes_no,
            dict.fromkeys(["Yes", "true", "True", "1"], "Yes")
            | dict.fromkeys(["yes", "TRUE", " Yes", "1.0", "No", None], "No"),
        ),
        (
            clinical.age_midpoint,
            {"[0-10)": 5, "[90-100)": 95}
            | dict.fromkeys(["Unknown", "[100-110)", "65", None]),
        ),
        (
            clinical.diagnosis_group,
            {
                "250.83": "250",
                "V58": "V58",
                "8": "8",
                "": "",
                "💊💊💊💊": "💊💊💊",
                None: None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_yes_no_accepts_booleans(spark):
    assert apply_column_function(
        spark, text.yes_no, [True, False, None], "boolean"
    ) == ["Yes", "No", "No"]


def test_ratio_returns_default_unless_denominator_is_positive(spark):
    divide_seven_by = partial(numbers.ratio, lit(7), undefined=0.0)
    assert apply_column_function(
        spark, divide_seven_by, [2, 0, -1, None], "bigint"
    ) == [3.5, 0.0, 0.0, 0.0]


def test_extreme_logits_do_not_overflow(spark):
    assert apply_column_function(
        spark, numbers.sigmoid, [-1e4, 0.0, 1e4], "double"
    ) == [0.0, 0.5, 1.0]
    assert apply_column_function(spark, numbers.softplus, [-1e4, 1e4], "double") == [
        0.0,
        1e4,
    ]


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict(line: str) -> list[str] | None:
        try:
            fields = next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None
        # The csv module accepts quotes in unquoted fields, so re-encode the fields to validate the line.
        field_patterns = (
            '"' + field.replace('"', '""') + '"' + ("" if '"' in field else f"|{field}")
            for field in fields
        )
        return (
            fields
            if re.fullmatch(
                ",".join(f"({pattern})" for pattern in field_patterns), line
            )
            else None
        )

    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('a,"', repeat=n)
    ]
    assert apply_column_function(spark, split_fields, lines) == [
        parse_strict(line) for line in lines
    ]


def test_class_balance_and_rule_metrics_are_rounded(spark):
    counts = [(0, 0, 120), (0, 1, 1031), (1, 0, 54), (1, 1, 3795)]
    outcomes_df = small_table(spark, counts, "actual bigint, predicted int, n bigint")
    assert_same_rows(
        checks.class_balance(outcomes_df), [(0, 1151, 23.02), (1, 3849, 76.98)]
    )
    assert_same_rows(
        checks.rule_metrics(outcomes_df), [(3795, 120, 1031, 54, 0.7864, 0.986, 0.8749)]
    )


def test_rounding_is_half_up_and_undefined_rule_metrics_are_null(spark):
    outcomes_df = small_table(
        spark, [(1, 0, 1), (0, 0, 799)], "actual long, predicted int, n long"
    )
    assert_same_rows(checks.class_balance(outcomes_df), [(0, 799, 99.88), (1, 1, 0.13)])
    assert_same_rows(checks.rule_metrics(outcomes_df), [(0, 799, 0, 1, None, 0.0, 0.0)])


def test_threshold_rates(spark):
    counts = [(761, 210, 20, 9), (0, 4, 0, 0)]
    confusion_df = small_table(spark, counts, "tp long, tn long, fp long, fn long")
    assert_same_rows(
        confusion_df.select(*map(confusion.rate, THRESHOLD_RATES)),
        [
            (761 / 781, 761 / 770, 1522 / 1551, 210 / 230, (761 / 770 + 210 / 230) / 2),
            (0.0, 0.0, 0.0, 1.0, 1.0),
        ],
    )

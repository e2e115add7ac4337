"""Edge-case rows for every rule. All data is synthetic, and the malformed text is intentional."""

from datetime import UTC, datetime, timedelta

from wardline.sources import schemas

ONE_MICROSECOND = timedelta(microseconds=1)
SPRING_TS = datetime(2024, 3, 31, 23, 30, tzinfo=UTC)
AUTUMN_TS = datetime(2024, 10, 1, tzinfo=UTC)
WINTER_TS = datetime(2025, 1, 1, tzinfo=UTC)

TEXTS = [
    *(
        "",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\xa0",
        "\u200b",
        "\u2028",
        "\x85",
        "\ufeffmark",
    ),
    *(
        " lead",
        "trail ",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "a\n\nb",
        "a,b",
        ",",
        "#note",
        "nul\x00l",
    ),
    *('"', '""', '"quoted"', 'in"side', '",', "\\", "a\\", '\\"', "\\N", "'"),
    *(
        "None",
        "NULL",
        "null",
        "NaN",
        "007",
        "1e3",
        "true",
        "é",
        "e\u0301",
        "１２３４",
        "💊💊💊💊",
    ),
    *("\uffff", "\U00010000", "long note, " * 3_000),
]

PATIENTS = [
    *((100 + n, text, text, text, SPRING_TS) for n, text in enumerate(TEXTS)),
    (1, None, "Female", "A", SPRING_TS),
    (1, "\u3000[70-80)\u2003", None, "B", AUTUMN_TS),
    (1, "\u3000[70-80)\u2003", "Male", None, WINTER_TS),
    (2, "[100-110)", "?", None, WINTER_TS),
    (None, "[0-10)", "Male", "C", SPRING_TS),
    (None, None, None, None, SPRING_TS),
]

ENCOUNTERS = [
    *(
        (100 + n, 100 + n, n % 3, 1, 2, n % 4, n % 2, SPRING_TS, SPRING_TS)
        for n in range(len(TEXTS))
    ),
    (1, 1, 0, None, None, None, None, SPRING_TS, SPRING_TS + timedelta(hours=168)),
    (
        1,
        1,
        0,
        None,
        None,
        None,
        1,
        SPRING_TS,
        SPRING_TS + timedelta(hours=168) + ONE_MICROSECOND,
    ),
    (2, 1, -1, 7, -1, 0, 2, None, AUTUMN_TS - ONE_MICROSECOND),
    (3, 2, 8, 0, 0, 0, 1, datetime(1969, 12, 31, 12, tzinfo=UTC), AUTUMN_TS),
    (4, 1, 3, 1, 1, 1, 0, SPRING_TS, SPRING_TS),
    (4, 0, 3, 1, 1, 1, 0, SPRING_TS, WINTER_TS),
    (5, None, 3, 1, 1, 1, 0, SPRING_TS, SPRING_TS),
    (5, 1, 3, 1, 1, 1, 0, SPRING_TS, AUTUMN_TS),
    (6, 1, 3, 1, 1, 1, 1, SPRING_TS, SPRING_TS),
    (7, 1, 3, 1, 1, 1, 1, SPRING_TS, SPRING_TS),
    (None, None, None, None, None, None, None, None, SPRING_TS),
]

TREATMENTS = [
    *(
        (100 + n, 7, None, 1, text, text, text, SPRING_TS)
        for n, text in enumerate(TEXTS)
    ),
    (1, 7, 1, 1, " Up\t", "Ch\n", " Yes", SPRING_TS),
    (2, None, None, None, None, None, None, SPRING_TS),
    (2, 365, -1, 99, "steady", "ch", "TRUE", WINTER_TS),
    *(
        (encounter_id, 1, 1, 1, "No", "No", "1", SPRING_TS)
        for encounter_id in (3, 4, 5, 6, None)
    ),
]

DIAGNOSES = [
    *((100 + n, 1 + n % 3, text, SPRING_TS) for n, text in enumerate(TEXTS)),
    (1, 1, "\U00010000", SPRING_TS),
    (1, 1, "\uffff", AUTUMN_TS),
    (1, 1, None, WINTER_TS),
    (1, 3, None, SPRING_TS),
    *((2, rank, "250.01", SPRING_TS) for rank in (None, -1, 0, 4, 99)),
    (None, None, None, SPRING_TS),
    (None, 1, "V58", SPRING_TS),
]

_LINES_BY_FILE = {
    (1, "patients"): [
        *('1,"a,b","say ""hi""",NULL', '"","","",""', ",,,", "-0, x ,y,z", "007,a,b,c"),
        *('1,a"b,c,d', '1,"a"b,c,d', '1,a,b,"c', '1,a,b,"c""', '1, "a",b,c', '"'),
        *("", "1,a,b", "1,a,b,c,", "patient_nbr,age,gender,race"),
        *(
            f"{number},a,b,c"
            for number in (" 7", "+7", "3.5", "１", "-", 2**63, -(2**63))
        ),
        '1,a,b,"' + 'x""' * 20_000 + '"',
    ],
    (2, "treatments"): ["1,2,3.0,,Up,Ch,TRUE", '2,3,4,,"No",1.,false'],
    (3, "diagnoses"): [],
    (4, "Patients"): ['1,a,b,"c'],
}
LANDED_LINES = [
    (file_id, line_no, feed, line, SPRING_TS)
    for (file_id, feed), lines in _LINES_BY_FILE.items()
    for line_no, line in enumerate(["header", *lines], start=1)
]

COHORT = [
    *((100 + n, None, n % 2, *[n] * 7, *[text] * 9) for n, text in enumerate(TEXTS)),
    (1, 1, 0, *[None] * 16),
    (2, 1, 1, *[None] * 16),
    (3, 1, 2, *[-1] * 7, *["Unknown"] * 9),
    (4, 1, 0, *[365] * 7, *["?"] * 9),
]

SCORE_LOG = [
    *(
        (1, "edges", p, actual, SPRING_TS, WINTER_TS)
        for p in (0.0, 0.3, 0.5, 1.0)
        for actual in (0, 1)
    ),
    *(
        (2, "edges", p, 1, SPRING_TS, WINTER_TS)
        for p in (None, float("nan"), float("inf"), -1e-9)
    ),
    (3, "edges", 5e-324, 1, SPRING_TS + timedelta(minutes=30), WINTER_TS),
    (None, "all positive", 0.25, 1, SPRING_TS, SPRING_TS),
    (4, "all negative", 0.75, 0, SPRING_TS, SPRING_TS),
    (4, "all negative", 0.25, 0, SPRING_TS, SPRING_TS),
    (5, "unusable", 0.5, -1, SPRING_TS, SPRING_TS),
]

ROWS_BY_TABLE = {
    schemas.PATIENTS: PATIENTS,
    schemas.ENCOUNTERS: ENCOUNTERS,
    schemas.TREATMENTS: TREATMENTS,
    schemas.DIAGNOSES: DIAGNOSES,
    schemas.LANDED_LINES: LANDED_LINES,
    schemas.COHORT: COHORT,
    schemas.SCORE_LOG: SCORE_LOG,
}

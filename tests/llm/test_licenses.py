import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bare_words,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support import assert_same_rows
from wardline.llm.license_templates import MENTIONS, TEMPLATES
from wardline.llm.licenses import find_licenses
from wardline.llm.reports import license_report


def reference_mentions(text):
    words = bare_words(text)
    return [
        {"label": label, "start": start, "end": start + len(phrase), "score": 1.0}
        for label, phrase in (
            (label, bare_words(template)) for label, template in MENTIONS
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def get_best_scores(spark, texts):
    rows = (
        find_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    sorted_matches = (
        sorted(row.matches, key=lambda match: match.score) for row in rows
    )
    return [
        {match.label: match.score for match in matches} for matches in sorted_matches
    ]


def test_finds_all_mention_spans(spark):
    parts = [
        "CC",
        "by",
        "general",
        "Public",
        "license",
        "all",
        "rights-",
        "reserved.",
        "é",
    ]
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(parts, k=n % 150))) for n in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, f"{generate_text(200_000, seed=0)} all rights reserved"),
    ]
    expected = [
        (doc_id, len(bare_words(text)), reference_mentions(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        find_licenses(create_documents_df(spark, rows), MENTIONS), expected
    )


def test_every_template_matches_its_own_text(spark):
    scores = get_best_scores(spark, [template for _, template in TEMPLATES])
    assert all(
        doc_scores[label] == 1 for (label, _), doc_scores in zip(TEMPLATES, scores)
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    notice = (
        "Permission is hereby granted, free of charge, to anybody obtaining a copy of this fine "
        "software and documentation files (the Software), to deal in the Software without "
    )
    with_phrase, without_phrase = get_best_scores(
        spark, [notice + "restriction", notice + "selling it"]
    )
    assert 0.8 < with_phrase["mit"] < 1 and without_phrase == {}


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        find_licenses(create_documents_df(spark, []), [("own", "free for all")])


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(create_documents_df(spark, [])).collect() == []


def test_license_report_matches_reference(spark, larger_dir):
    expected = []
    for doc_id, text in stored(larger_dir, "documents", "doc_id", "text"):
        matches = reference_mentions(text)
        starts = sorted(match["start"] for match in matches) or [None]
        labels = ",".join(sorted({match["label"] for match in matches}))
        expected.append(
            (doc_id, len(bare_words(text)), len(matches), starts[0], starts[-1], labels)
        )
    rows = license_report(spark, larger_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    reported_labels = {row.labels for row in rows}
    assert {"apache-2.0", "mit", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} <= reported_labels
    assert all((row.score > 0) == bool(row.labels) for row in rows)

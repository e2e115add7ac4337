import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bare_words,
    create_documents_df,
    generate_text,
    sha256,
    stored,
)
from tests.support import assert_same_rows
from wardline.llm.decontamination import drop_contaminated, find_contamination
from wardline.llm.reports import contamination_report
from wardline.llm.wu_manber import WuManber

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = generate_text(30, seed=1)
BENCHMARK_ITEMS = [
    *(
        (10, PASSAGE),
        (10, PASSAGE),
        (9, PASSAGE[:120]),
        (2, "Two words!"),
        (3, "twice"),
    ),
    *((None, "without an id"), (4, None), (5, "?!"), (6, "la la la")),
]
DOCS = [
    *EDGE_CASE_ROWS,
    (1, PASSAGE.upper().replace(" ", ", ")),
    (2, "it ends in two"),
    (3, "words begin the next one"),
    (4, "la " * 50),
    (5, f"{generate_text(200_000, seed=2)} {PASSAGE}"),
    (6, f"{generate_text(38, seed=3)} two-words"),
    (7, f"{generate_text(39, seed=3)} two-words"),
]


def reference_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = bare_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in docs:
        words = bare_words(text)
        positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        is_contaminated = bool(positions) and 20 * len(positions) >= len(words)
        yield doc_id, len(words), sorted(positions), sorted(
            map(str, matched_ids - {None})
        ), is_contaminated


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    source = rng.integers(0, 2, 60)
    text = rng.integers(0, 2, 5000)
    matcher = WuManber(source, np.arange(20), length)
    positions, string_ids = matcher.search(text)
    patterns, counts = matcher.patterns_of(string_ids)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = [
        (position, pattern)
        for pattern in range(20)
        for position in np.flatnonzero(
            (windows == source[pattern : pattern + length]).all(axis=1)
        )
    ]
    assert expected and sorted(zip(np.repeat(positions, counts), patterns)) == sorted(
        expected
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_handles_edge_cases_with_single_or_multiple_shards(spark, part_bytes):
    docs = create_documents_df(spark, DOCS)
    items = create_documents_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    result_df = find_contamination(docs, items, part_bytes=part_bytes)
    assert_same_rows(result_df, reference_contamination(DOCS, BENCHMARK_ITEMS))


def test_sharded_matchers_are_built_on_executors(spark, monkeypatch):
    def build_matcher_in_task(*args):
        if TaskContext.get() is None:
            raise RuntimeError("A search table was built outside a task")
        return WuManber(*args)

    monkeypatch.setattr("wardline.llm.decontamination.WuManber", build_matcher_in_task)
    items = [(n, generate_text(2000, seed=n)) for n in range(6)]
    docs = [(n, generate_text(20, seed=n)) for n in range(8)]
    benchmark_df = create_documents_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, docs), benchmark_df, part_bytes=30_000
    )
    assert_same_rows(result_df, reference_contamination(docs, items))


def test_drops_only_contaminated_rows_with_single_udf_evaluation(spark, capsys):
    docs = create_documents_df(spark, DOCS)
    clean_df = drop_contaminated(
        docs, create_documents_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    clean_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert clean_df.columns == docs.columns
    expected = [
        row
        for row, result in zip(DOCS, reference_contamination(DOCS, BENCHMARK_ITEMS))
        if not result[-1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("docs, items", [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])])
def test_handles_empty_documents_or_benchmark(spark, docs, items):
    result_df = find_contamination(
        create_documents_df(spark, docs), create_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(result_df, reference_contamination(docs, items))


def test_contamination_report_matches_reference(spark, sample_dir):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    items = stored(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(matched_ids),
            sha256(",".join(matched_ids)),
            is_contaminated,
        )
        for doc_id, n_words, positions, matched_ids, is_contaminated in reference_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(contamination_report(spark, sample_dir), expected)

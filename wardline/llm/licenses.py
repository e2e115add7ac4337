"""License notice detection using a positional inverted index of each template's rarest words.

A first pass computes the document frequency of every template word. For each template, the
highest-IDF words of its first key phrase are indexed with their positions. Document words are then
looked up in the index. Key phrases are verified and similarity is scored only where all of a
template's postings agree on the same start position. Because the indexed words are required for a
match, document frequencies affect the number of candidates but never the results.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import to_struct_array, concat_ranges
from wardline.llm.license_templates import TEMPLATES
from wardline.llm.tasks import map_chunks, null_to_empty, apply_text_udf
from wardline.llm.words import LOWER_ALPHANUMERIC, split_words

MIN_SCORE = 0.6
INDEXED_WORDS = 3
# Maximum number of words by which insertions and deletions may shift part of a notice.
ALIGNMENT_TOLERANCE = 8

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_MATCHES_SCHEMA = "n_words long, matches array<struct<label: string, start: long, end: long, score: double>>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find all license template matches in each text and return `doc_id`, `n_words` and `matches`.

    Each match has a `label`, a word span (zero-based `start`, exclusive `end`) and a `score`: the
    fraction of template words matched in order, which must be at least `min_score`. Matches are
    sorted by those fields. Text is split on ASCII punctuation and whitespace and ASCII-lowercased.
    See `license_templates` for the template syntax.

    Each row is scanned independently and in full, including duplicates and rows with a null ID.
    Null or empty text has no words or matches. Empty input yields no rows.
    """
    vocabulary: dict[str, int] = {}
    parsed = [
        _Template.parse(label, template_text, vocabulary)
        for label, template_text in templates
    ]
    index = _LicenseIndex(
        parsed, vocabulary, _compute_document_frequencies(docs, vocabulary), min_score
    )
    scan_result = apply_text_udf("text", index.scan, _MATCHES_SCHEMA)
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")


@dataclass(frozen=True)
class _Template:
    label: str
    words: list[int]
    key_phrases: list[slice]

    @staticmethod
    def parse(
        label: str, template_text: str, vocabulary: dict[str, int]
    ) -> "_Template":
        """Parse a template, adding any new words to `vocabulary` in place."""
        parts = split_words(
            pa.array(re.split(r"[\[\]]", template_text)), LOWER_ALPHANUMERIC
        )
        word_ids = [
            vocabulary.setdefault(word, len(vocabulary))
            for word in parts.values.to_pylist()
        ]
        offsets = parts.bounds[1:-1].tolist()
        phrases = [
            slice(start, end)
            for start, end in zip(offsets[::2], offsets[1::2])
            if start < end
        ]
        if not phrases:
            raise ValueError(
                f"A template for {label} has no key phrase in square brackets"
            )
        return _Template(label, word_ids, phrases)

    def match(self, text: np.ndarray, start: int) -> tuple[str, int, int, float] | None:
        """Return the match for the template at `start`, anchored on its first key phrase, or None."""
        anchor, *other_phrases = self.key_phrases
        if not self._holds(text, anchor, start):
            return None
        starts = range(start - ALIGNMENT_TOLERANCE, start + ALIGNMENT_TOLERANCE + 1)
        if not all(
            any(self._holds(text, phrase, pos) for pos in starts)
            for phrase in other_phrases
        ):
            return None
        if self._holds(text, slice(0, len(self.words)), start):
            return self.label, start, start + len(self.words), 1.0
        left = start + anchor.start
        right = start + anchor.stop
        n_before, left_span = _align(
            self.words[: anchor.start][::-1], text[:left][::-1]
        )
        n_after, right_span = _align(self.words[anchor.stop :], text[right:])
        score = (n_before + right - left + n_after) / len(self.words)
        return self.label, left - left_span, right + right_span, score

    def _holds(self, text: np.ndarray, phrase: slice, start: int) -> bool:
        phrase_start = start + phrase.start
        phrase_end = start + phrase.stop
        return (
            phrase_start >= 0
            and text[phrase_start:phrase_end].tolist() == self.words[phrase]
        )


def _align(word_ids: list[int], text: np.ndarray) -> tuple[int, int]:
    """Align `word_ids` with the start of `text` and return the matched word count and end offset."""
    matcher = SequenceMatcher(
        None,
        word_ids,
        text[: len(word_ids) + ALIGNMENT_TOLERANCE].tolist(),
        autojunk=False,
    )
    blocks = matcher.get_matching_blocks()[:-1]
    return sum(block.size for block in blocks), (
        blocks[-1].b + blocks[-1].size if blocks else 0
    )


class _LicenseIndex:
    def __init__(
        self,
        templates: list[_Template],
        vocabulary: dict[str, int],
        frequencies: np.ndarray,
        min_score: float,
    ):
        self.templates = templates
        self.vocabulary = vocabulary
        self.min_score = min_score
        postings = []
        for template_idx, template in enumerate(templates):
            phrase = template.key_phrases[0]
            positions_by_idf = phrase.start + np.argsort(
                frequencies[template.words[phrase]], kind="stable"
            )
            postings += [
                (template.words[pos], template_idx, pos)
                for pos in positions_by_idf[:INDEXED_WORDS]
            ]
        self.words, self.template_nos, self.places = np.array(sorted(postings)).T
        self.n_posted = np.bincount(self.template_nos)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        word_ids = words.numbers(self.vocabulary)
        hit_positions = np.flatnonzero(np.isin(word_ids, self.words))
        posting_starts = np.searchsorted(self.words, word_ids[hit_positions])
        n_postings = (
            np.searchsorted(self.words, word_ids[hit_positions], "right")
            - posting_starts
        )
        positions = np.repeat(hit_positions, n_postings)
        postings = concat_ranges(posting_starts, n_postings)

        text_indices = words.text_of(positions)
        starts = positions - words.bounds[text_indices] - self.places[postings]
        candidates = np.column_stack(
            [text_indices, self.template_nos[postings], starts]
        )
        candidates, n_hits = np.unique(candidates, axis=0, return_counts=True)

        matches = [set() for _ in range(len(texts))]
        for text_idx, template_idx, start in candidates[
            n_hits == self.n_posted[candidates[:, 1]]
        ].tolist():
            text = word_ids[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            match = self.templates[template_idx].match(text, start)
            if match and match[-1] >= self.min_score:
                matches[text_idx].add(match)
        sorted_matches = pa.array(map(sorted, matches), pa.list_(_MATCH_TYPE))
        return to_struct_array(n_words=words.counts, matches=sorted_matches)


def _compute_document_frequencies(
    docs: DataFrame, vocabulary: dict[str, int]
) -> np.ndarray:
    """Return the number of documents containing each vocabulary word."""
    vocab_size = len(vocabulary)

    def count_partition(batches):
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            words = split_words(batch["text"], LOWER_ALPHANUMERIC)
            word_ids = words.numbers(vocabulary)
            hit_positions = np.flatnonzero(word_ids >= 0)
            unique_per_doc = (
                np.unique(
                    words.text_of(hit_positions) * vocab_size + word_ids[hit_positions]
                )
                % vocab_size
            )
            counts += np.bincount(unique_per_doc, minlength=vocab_size)
        yield pa.record_batch({"word": np.arange(vocab_size), "n": counts})

    partial_counts = map_chunks(
        docs.select(null_to_empty("text").alias("text")),
        count_partition,
        "word long, n long",
    )
    totals = dict(partial_counts.groupBy("word").agg(F.sum("n")).collect())
    return np.array([totals.get(word_id, 0) for word_id in range(vocab_size)])

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import bare_words, lower_ascii, spaced_words
from wardline.llm.hashing import hash_sequences, mix_bits
from wardline.llm.words import (
    PRESERVE_CASE,
    LOWER_ALPHANUMERIC,
    LOWER_CASE,
    split_words,
)

TEXTS = st.lists(
    st.text("aAZé_1 \t\n\x0b\x1c\x00\u00a0😀.", max_size=30), min_size=2, max_size=6
)
SPLITTERS = {
    PRESERVE_CASE: spaced_words,
    LOWER_CASE: lambda text: spaced_words(lower_ascii(text)),
    LOWER_ALPHANUMERIC: bare_words,
}


@settings(database=None, deadline=None)
@given(TEXTS, st.sampled_from(list(SPLITTERS)))
def test_words_and_hashes_match_regex_tokenization(texts, translation_table):
    words = split_words(pa.array(texts)[1:], translation_table)
    expected = [SPLITTERS[translation_table](text) for text in texts[1:]]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    tokens = words.values.to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == [word for doc_words in expected for word in doc_words]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_sequence_hashes_match_iff_sequences_are_equal():
    values = np.random.default_rng(0).integers(0, 2, 5000)
    starts = np.arange(4990)
    hashes = hash_sequences(mix_bits(values), starts, 10).tolist()
    windows = [tuple(values[start : start + 10]) for start in starts]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))

"""Batch tokenization of the leaves of the concatenation tree.

For a lowercasing word tokenizer, each distinct word in a batch is encoded once: it is split into
letter runs, single digits and punctuation or symbol runs, which are passed to `MergeTable`. Words
with context-dependent splits, and all other tokenizers, fall back to the `tokenizers` library.
Both paths produce the same token IDs.
"""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unpack_string_array,
    concat_list_groups,
    list_parent_indices,
    find_run_offsets,
)
from wardline.llm.merges import MergeTable, build_byte_symbols
from wardline.llm.words import PRESERVE_CASE, split_words

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# For longer words, the library's heap-based BPE is faster than the matrix implementation.
MATRIX_WORD_BYTES = 48

# Pipeline steps of a lowercasing word tokenizer, as serialized in its JSON config.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_CONTEXTUAL, _LETTER, _DIGIT, _SIGN = range(4)
_CHAR_CLASS_BY_CATEGORY = {"L": _LETTER, "N": _DIGIT, "P": _SIGN, "S": _SIGN}
# NFC normalization composes these letters into syllables.
_HANGUL_JAMO = range(0x1100, 0x1200)
# Code points beyond the table are clipped to its last entry, which is unassigned and so contextual.
_CHAR_TABLE_SIZE = 1 << 16


class LeafEncoder:
    """Encoder that produces the same IDs as the given tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        self.tokenizer = tokenizer
        self.merges = None
        self.characters = None
        if _is_word_tokenizer(config):
            model = config["model"]
            self.merges = MergeTable(
                model["vocab"], model["merges"], model["end_of_word_suffix"]
            )
            special_start_chars = {
                "'",
                *(token["content"][0].lower() for token in config["added_tokens"]),
            }
            self.characters = _CharacterTable(special_start_chars)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts as token IDs."""
        if self.merges is None:
            return pa.array(self.encode_few(texts.to_pylist()), TOKEN_IDS_TYPE)
        words = split_words(texts, PRESERVE_CASE)
        dict_array = words.values.dictionary_encode()
        return concat_list_groups(
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
            words.bounds,
        )

    def encode_few(self, texts: list[str]) -> list[np.ndarray]:
        """Encode texts one at a time, for when there are too few to benefit from batching."""
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_short = pc.binary_length(words).to_numpy() <= MATRIX_WORD_BYTES
        use_fast_path = is_short & self.characters.are_plain(words)
        pre_tokens, offsets = self.characters.cut(words.filter(use_fast_path))
        dict_array = pre_tokens.dictionary_encode()
        fast_ids = concat_list_groups(
            self.merges.encode(dict_array.dictionary).take(dict_array.indices), offsets
        )
        fallback_ids = pa.array(
            self.encode_few(words.filter(~use_fast_path).to_pylist()), TOKEN_IDS_TYPE
        )
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_ids) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, fallback_ids]).take(indices)


class _CharacterTable:
    """Lookup table of character class and lowercase form for context-independent characters.

    Excludes marks, whitespace, control characters and the `special_start_chars` that begin
    contractions and special tokens. Also excludes characters whose category has changed since
    Unicode 3.2, because libraries may disagree on them.
    """

    def __init__(self, special_start_chars: set[str]):
        self.kinds = np.full(_CHAR_TABLE_SIZE, _CONTEXTUAL, np.uint8)
        self.lower = np.zeros(_CHAR_TABLE_SIZE, "<u4")
        for code_point in range(_CHAR_TABLE_SIZE):
            character = chr(code_point)
            lower = chr(code_point).lower()
            if (
                len(lower) > 1
                or lower in special_start_chars
                or code_point in _HANGUL_JAMO
            ):
                continue
            category = unicodedata.category(lower)
            if (
                category != "Lu"
                and _is_normalization_stable(character)
                and _is_normalization_stable(lower)
            ):
                self.kinds[code_point] = _CHAR_CLASS_BY_CATEGORY.get(
                    category[0], _CONTEXTUAL
                )
                self.lower[code_point] = ord(lower)

    def are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words with no context-dependent characters."""
        code_points, word_indices = _to_code_points(words)
        is_contextual = self.kinds.take(code_points, mode="clip") == _CONTEXTUAL
        return np.bincount(word_indices[is_contextual], minlength=len(words)) == 0

    def cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split context-independent words, returning lowercase pre-tokens and per-word offsets."""
        code_points, word_indices = _to_code_points(words)
        char_classes = self.kinds.take(code_points)
        lower = self.lower.take(code_points)
        char_offsets = find_run_offsets(
            word_indices,
            char_classes,
            np.cumsum(char_classes == _DIGIT, dtype=np.int32),
        )
        byte_offsets = lengths_to_offsets(
            np.int8(1) + (lower >= 0x80) + (lower >= 0x800)
        )[char_offsets]
        data = lower.tobytes().decode("utf-32-le").encode()
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(char_offsets) - 1, *map(pa.py_buffer, (byte_offsets, data))
        )
        return pre_tokens, find_run_offsets(word_indices[char_offsets[:-1]])


def _is_word_tokenizer(config: dict) -> bool:
    model = config["model"]
    suffix = config["model"].get("end_of_word_suffix")
    return bool(
        suffix
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["ignore_merges"]
        )
        and model["vocab"].keys()
        >= {*build_byte_symbols(), *build_byte_symbols(suffix)}
        and len(set(map(tuple, model["merges"]))) == len(model["merges"])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _is_normalization_stable(character: str) -> bool:
    is_unchanged = unicodedata.ucd_3_2_0.category(character) == unicodedata.category(
        character
    )
    return is_unchanged and unicodedata.is_normalized("NFC", character)


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of all words and the word index of each code point."""
    utf32_bytes = unpack_string_array(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), list_parent_indices(
        pc.utf8_length(words).to_numpy()
    )

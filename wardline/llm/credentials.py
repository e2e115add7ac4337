"""Detect and redact secrets using a keyword prefilter, anchored regexes and checksums.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is tried only at
the start offsets of its keywords, and a match is reported only if it passes the rule's validator.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from wardline.llm.checksums import (
    has_base58_checksum,
    has_base62_checksum,
    has_bech32_checksum,
)
from wardline.llm.tasks import apply_text_udf

MASK = "[REDACTED]"

# Keyword matching ignores case and maps every hex digit to "0". This lets a single keyword match
# any hex run, and at worst produces a few extra candidate offsets for the regexes.
_BYTE_NORMALIZATION_TABLE = re.sub(rb"[0-9a-f]", b"0", bytes(range(256)).lower())

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of `pattern` must begin with one of `keywords`."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


# Secrets detected by pattern and length alone.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
)

# Published key formats. All except PEM include a checksum, which filters out false positives.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([A-Za-z0-9]{36})\b",
        lambda match: has_base62_checksum(match[1]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"\bnpm_([A-Za-z0-9]{36})\b",
        lambda match: has_base62_checksum(match[1]),
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"\b[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: has_base58_checksum(match[0]),
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        lambda match: has_bech32_checksum(match[0]),
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY[A-Z ]*)-----(?:[^-]|-(?!-))++-----END \1-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and `spans`, with the `kind`, `start` and `end` of each detected secret.

    Offsets are zero-based code point indices and `end` is exclusive. Spans are sorted by start,
    then by rule order. Spans of the same kind never overlap: the leftmost match consumes its
    characters, even if it fails validation.

    Each row is scanned independently and in full, including duplicates and rows with a null ID.
    Null or empty text has no spans, and empty input returns no rows.
    """
    scanner = _SecretScanner(rules)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(scanner.spans(text)) for text in texts.to_pylist()],
            pa.list_(_SPAN_TYPE),
        )

    spans = apply_text_udf(
        "text", find_spans, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    text: Column | str, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> Column:
    """Replace each secret, or group of overlapping secrets, with one `mask`. Preserve nulls."""
    scanner = _SecretScanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redact(value, mask) for value in texts.to_pylist()], pa.string()
        )

    return when(isnotnull(text), apply_text_udf(text, redact, "string"))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_fold, rule.keywords):
                entries = [*self.keywords.get(keyword, []), (len(keyword), rule_idx)]
                self.keywords.add_word(keyword, entries)
        self.keywords.make_automaton()

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        candidates = sorted(
            (last_idx + 1 - length, rule_idx)
            for last_idx, entries in self.keywords.iter(_fold(text))
            for length, rule_idx in entries
        )
        last_match_ends = [0] * len(self.rules)
        for start, rule_idx in candidates:
            if start >= last_match_ends[rule_idx] and (
                match := self.patterns[rule_idx].match(text, start)
            ):
                last_match_ends[rule_idx] = match.end()
                if self.rules[rule_idx].is_valid(match):
                    yield self.rules[rule_idx].kind, start, match.end()

    def redact(self, text: str, mask: str) -> str:
        segments, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                segments += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]])


def _fold(text: str) -> str:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).decode()

"""Credential detection and redaction using built-in Spark functions, with no Python UDFs or shuffles.

Three regexes detect secrets in known formats. A sliding-window entropy test detects random-looking
strings in any other format. Offsets are zero-based and count code points; end offsets are exclusive.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

ENTROPY_KIND = "entropy"


class SecretPattern(NamedTuple):
    """A known secret format: a regex whose capture ``group`` must have at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


class CharacterClass(NamedTuple):
    """Entropy rule for an alphabet: a run is flagged if any window reaches ``min_bits`` per character."""

    alphabet: str
    window: int
    min_bits: float
    must_have: tuple[str, ...]
    """Patterns that must all match within a run. These filter out words and plain numbers."""


@dataclass(frozen=True)
class SecretRules:
    shapes: tuple[SecretPattern, ...] = (
        SecretPattern(
            "assign",
            r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            group=2,
            min_chars=8,
        ),
        SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
        SecretPattern("hex", r"[0-9a-f]{32,}"),
    )
    candidate: str = r"[A-Za-z0-9+/_-]{20,}={0,2}"
    """Regex that selects candidate strings for the entropy test."""
    classes: tuple[CharacterClass, ...] = (
        CharacterClass(hexdigits, 32, 3.0, ("[0-9]", "[A-Fa-f]")),
        CharacterClass(ascii_letters + digits, 20, 3.6, ("[0-9][A-Za-z]+[0-9]",)),
        CharacterClass(
            ascii_letters + digits + "+/_-",
            24,
            4.1,
            ("[0-9]", "[a-z][A-Z]", "[A-Z][A-Z0-9]"),
        ),
    )
    allowed: tuple[str, ...] = (
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^sha(1|256|384|512)-",
        r"(?i)example|placeholder|changeme|your[_-]",
        r"(?i)abcdefgh|01234567|12345678",
    )
    """Allowlist of known false positives: UUIDs, integrity hashes, placeholders and sequential characters.

    The allowlist suppresses entropy findings only; known secret formats are always reported.
    """
    whole_matches: bool = False
    """Whether a span covers the full match, such as ``token = value``, rather than just the value."""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body's lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of a non-empty array by doubling, in O(n log n) rather than O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    return aggregate(
        sequence(lit(0), F.log2(size(values)).cast("int")), values, scan_step
    )


def _find_match_spans(
    text: Column,
    rule: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column],
    whole_match: bool = False,
) -> Column:
    """Return the spans of leftmost matches that satisfy ``predicate``. The capture group must end the match."""
    # Each chunk runs from the end of one match to the end of the next.
    chunks = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    ends = _let(
        transform(chunks, lambda chunk: length(chunk)),
        lambda lengths: _prefix_scan(lengths, operator.add),
    )

    def extract_matches(group: int) -> Column:
        return regexp_extract_all(text, lit(rule.pattern), group)

    def build_span(match_text: Column, end: Column) -> Column:
        start = end - length(match_text)
        fields = (
            start.alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return struct(*fields)

    def keep_if_valid(value: Column, span: Column) -> Column:
        return when((length(value) >= rule.min_chars) & predicate(value), span)

    def find_spans(values: Column) -> Column:
        spans = zip_with(
            extract_matches(0) if whole_match and rule.group else values,
            ends,
            build_span,
        )
        valid_spans = F.filter(
            zip_with(values, spans, keep_if_valid), lambda span: span.isNotNull()
        )
        return when(size(values) > 0, valid_spans).otherwise(array())

    return _let(extract_matches(rule.group), find_spans)


def peak_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of size ``window``.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts ``n``.
    Sliding the window changes at most two counts, so the sum is updated incrementally.
    """
    terms = [count * log2(count) if count else 0.0 for count in range(window + 2)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def build_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            entering = symbols[i]
            leaving = coalesce(get(symbols, i - window), lit(-1))
            counts = acc["counts"]
            decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0.0)
            weight = acc["weight"] + when(entering == leaving, 0.0).otherwise(
                deltas[counts[entering]] - decrement
            )

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - (symbol == leaving).cast("int")
                )

            min_weight = least(acc["least"], when(i >= window - 1, weight))
            return build_state(transform(counts, update_count), weight, min_weight)

        initial_state = build_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        indices = sequence(lit(0), size(symbols) - 1)
        return aggregate(
            indices,
            initial_state,
            slide_window,
            lambda acc: log2(window) - acc["least"] / window,
        )

    return _let(
        transform(split(text, ""), lambda char: position(char, lit(alphabet)) - 1),
        scan_windows,
    )


def _is_high_entropy(candidate: Column, rules: SecretRules) -> Column:
    def has_random_run(char_class: CharacterClass) -> Column:
        def is_random(run: Column) -> Column:
            checks = [run.rlike(pattern) for pattern in char_class.must_have]
            return reduce(
                operator.and_,
                [
                    *checks,
                    peak_entropy(run, char_class.alphabet, char_class.window)
                    >= char_class.min_bits,
                ],
            )

        runs = regexp_extract_all(
            candidate,
            lit(f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"),
            0,
        )
        return exists(runs, is_random)

    is_allowlisted = reduce(
        operator.or_, map(candidate.rlike, rules.allowed), lit(False)
    )
    return ~is_allowlisted & reduce(
        operator.or_, map(has_random_run, rules.classes), lit(False)
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) spans, sorted by start offset and then rule order."""
    text = coalesce(text, lit(""))
    pattern_spans = [
        _find_match_spans(text, rule, rank, lambda _: lit(True), rules.whole_matches)
        for rank, rule in enumerate(rules.shapes)
    ]
    entropy_rule = SecretPattern(ENTROPY_KIND, rules.candidate)
    entropy_spans = _find_match_spans(
        text,
        entropy_rule,
        len(pattern_spans),
        lambda value: _is_high_entropy(value, rules),
    )
    return transform(
        sort_array(concat(*pattern_spans, entropy_spans)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping or adjacent spans with one marker. ``spans`` must be non-empty."""

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            chunk = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def render_gap_and_marker(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > prev_end),
                concat(decode_slice(prev_end, span["start"]), lit(marker)),
            )

        suffix = decode_slice(
            element_at(max_ends, -1), (length(encoded) / 4).cast("int")
        )
        return concat(array_join(transform(spans, render_gap_and_marker), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not have to scan the preceding text.
    max_ends = _prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    encoded = encode(make_valid_utf8(text), "UTF-32")
    return _let(
        encoded,
        lambda encoded: _let(
            max_ends, lambda max_ends: rebuild_text(encoded, max_ends)
        ),
    )


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``secret_spans`` of each full text.

    Null and empty texts have no spans. Rules are applied independently, so spans may overlap. Each
    row is scanned separately, including duplicates and rows with a null id. Empty input returns no rows.
    """
    return docs.withColumn("secrets", secret_spans(col("text"), rules))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets that ``scan_secrets`` detects with ``marker``.

    Null texts and texts without secrets are unchanged. Duplicate rows are each redacted, and empty
    input returns no rows.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _replace_spans(text, spans, marker)).otherwise(
            text
        )

    return docs.withColumn("text", _let(secret_spans(text, rules), redact))

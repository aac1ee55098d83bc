"""Detect and mask PII and secrets using built-in Spark functions, without shuffles or Python UDFs.

A regex finds candidate spans, a validator checks them, and context keywords adjust the score.
Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_CONTEXT_CHARS = 40
_MIN_KEY_SYMBOLS = 6
_POSITIVE_CUE_BONUS = 0.3
_NEGATIVE_CUE_PENALTY = 0.2
# Context keywords suggesting that a number is a non-personal identifier.
_NEGATIVE_CUES = "version|build|release|isbn|sku|serial|invoice|order|tracking"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        pattern: regex for leftmost, non-overlapping candidates. Matches must not be empty.
        confirms: validates a match. Invalid matches are dropped without retrying their substrings.
        score: base confidence of a valid match, before context adjustments.
        cues: regex alternation of keywords that raise the score when found near a match.
        marker: cheap prefilter regex that must match any text with a candidate; others are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str
    marker: str = "[0-9]"


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    return (
        _array_sum(F.transform(F.reverse(_extract_digits(number)), weight_digit)) % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(match: Column) -> Column:
    return _count_digits(match).between(12, 19) & passes_luhn(match)


def _is_ip_address(match: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_iban(match: Column) -> Column:
    return F.length(F.replace(match, F.lit(" "))).between(15, 34) & passes_mod_97(match)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _is_routing_number(match: Column) -> Column:
    weights = F.lit([3, 7, 1])
    weighted = F.transform(
        _extract_digits(match), lambda digit, index: digit * weights[index % 3]
    )
    return _array_sum(weighted) % 10 == 0


def _looks_random(match: Column) -> Column:
    """Check whether a string is varied enough to be a generated key, not a word or placeholder."""
    is_mixed = match.rlike("[A-Za-z]") & match.rlike("[0-9]|[a-z][A-Z]")
    return is_mixed & (F.size(F.array_distinct(F.split(match, ""))) >= _MIN_KEY_SYMBOLS)


def _is_not_placeholder(match: Column) -> Column:
    return ~match.rlike(r"^(?:<.*>|\$?\{.*\}|\$[A-Z_]+|[*xX.]+)$")


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long
# runs of letters or digits. A base score of 0.7 or more never drops below 0.5 in any context,
# while the other recognizers need a positive cue to reach that threshold.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda match: F.lit(True),
        score=0.8,
        cues="e-?mail|mail|contact|courriel|correo",
        marker="@",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        confirms=_is_ip_address,
        score=0.7,
        cues="ip|host|server|address|adresse|dirección",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=_is_card,
        score=0.7,
        cues="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda match: _count_digits(match).between(9, 15),
        score=0.7,
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        confirms=_is_iban,
        score=0.8,
        cues="iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_social_security_number,
        score=0.4,
        cues="ssn|social security",
    ),
    Recognizer(
        kind="routing",
        pattern=r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        confirms=_is_routing_number,
        score=0.3,
        cues="routing|aba|rtn",
    ),
    Recognizer(
        kind="secret",
        pattern=r"""(?<=[=: "'])(?<=[=:] {0,3}["']?|[Bb]earer )(?!//)(?=[\w+/~.-]{16})"""
        r"[\w+/~-]++(?:\.[\w+/~-]++)*+=*+",
        confirms=_looks_random,
        score=0.4,
        cues="[a-z]*(?:token|secret|key)|password|passwd|credentials?|auth|authorization|bearer",
        marker="[=:]|earer ",
    ),
    Recognizer(
        kind="password",
        pattern=r"""(?<=["'])(?<=(?i:password|passwort|passwd|pwd)["']? {0,3}[=:] {0,3}["'])"""
        r"""[^"'\r\n]++(?=["'])""",
        confirms=_is_not_placeholder,
        score=0.7,
        cues="user|username|login|account",
        marker="[=:]|earer ",
    ),
    Recognizer(
        kind="private_key",
        pattern=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]++(?![^\r\n]))*+"
        r"(?:\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        confirms=lambda match: match.rlike("[A-Za-z0-9+/]{32}"),
        score=0.9,
        cues="ssh|rsa|pem|certificate",
        marker="-----BEGIN ",
    ),
)


def find_personal_data(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row; see ``personal_data_spans``.

    Null or empty texts have no spans. Rows with null or duplicate ids are preserved.
    """
    spans = personal_data_spans(
        F.col("text"), min_score=min_score, recognizers=recognizers
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. Null texts remain null.
    """
    text = F.col("text").cast("string")
    spans = personal_data_spans(text, min_score=min_score, recognizers=recognizers)

    def mask_text(detected_spans: Column) -> Column:
        return F.when(
            F.size(detected_spans) > 0, _replace_spans(text, detected_spans)
        ).otherwise(text)

    return docs.withColumn("text", _let(spans, mask_text))


def personal_data_spans(
    text: Column,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return valid spans (``kind``, ``start``, ``end``, ``score``) scoring at least ``min_score``.

    Spans are sorted by start offset, then by recognizer order. Different kinds may overlap.
    """
    markers = list(dict.fromkeys(recognizer.marker for recognizer in recognizers))

    def detect_spans(full_text: Column) -> Column:
        def run_recognizers(has_marker: Column) -> Column:
            span_arrays = [
                _spans_or_empty(
                    has_marker[markers.index(rule.marker)],
                    _find_spans(full_text, rule, rank),
                )
                for rank, rule in enumerate(recognizers)
            ]
            return F.concat(*span_arrays)

        return _let(
            F.array(*(full_text.rlike(marker) for marker in markers)), run_recognizers
        )

    spans = _let(F.coalesce(text.cast("string"), F.lit("")), detect_spans)
    return F.transform(
        F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: F.struct(
            *(span[key].alias(key) for key in ("kind", "start", "end", "score"))
        ),
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span per match, with a null score if invalid, or no spans if all are invalid.

    Spark does not return match offsets, so they are derived from the gaps between matches.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_match(recognizer, gaps[index], gaps[index + 1])
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.confirms(matches[index]), score).alias("score"),
            )

        end_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            _scan(end_deltas, lambda left, right: left + right), build_span
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = _let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return _spans_or_empty(F.exists(matches, recognizer.confirms), spans)

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def has_cue(cues: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})").cast("int")

    adjustment = _POSITIVE_CUE_BONUS * has_cue(
        recognizer.cues
    ) - _NEGATIVE_CUE_PENALTY * has_cue(_NEGATIVE_CUES)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)


def _replace_spans(text: Column, spans: Column) -> Column:
    # UTF-32 is fixed-width, so the cost of a slice depends on its length and not on its offset.
    def build_masked_text(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            preceding_text = slice_text(max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(preceding_text, tag)
            )

        trailing_text = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32_text) / 4).cast("int")
        )
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), trailing_text)

    running_max_ends = _scan(F.array_prepend(spans["end"], 0), F.greatest)
    return _let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32_text: _let(
            running_max_ends, lambda max_ends: build_masked_text(utf32_text, max_ends)
        ),
    )


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (running sum or maximum) of a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)

        def combine_at_stride(value: Column, index: Column) -> Column:
            return F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            )

        return F.transform(acc, combine_at_stride)

    def run_scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return _let(values, run_scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_SCHEMA))


def _extract_digits(text: Column) -> Column:
    digits = F.regexp_extract_all(text, F.lit("[0-9]"), 0)
    return F.transform(digits, lambda digit: digit.cast("int"))


def _count_digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)

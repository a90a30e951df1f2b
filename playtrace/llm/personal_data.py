"""Detect and mask PII using built-in Spark expressions, without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower each span's score. All patterns run in linear time and constant stack space: their
quantifiers are possessive, and they only match from the start of a run of their characters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.llm.columns import let, offsets, or_empty, total, with_substrings

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)
# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_CARD_CONTEXT_WORDS = ("card", "visa", "mastercard", "carte", "karte", "tarjeta")
_SPANS_SCHEMA = "array<struct<start:long,rank:int,end:long,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """A PII rule that detects the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    The base ``score`` is raised by ``SUPPORT`` near a ``context`` word and lowered by ``DOUBT``
    near a negative context word. Texts containing none of the characters in ``needs`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    needs: str = "0123456789"


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum of an IBAN without spaces. Letters A-Z map to 10-35."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    return F.when(F.length(_digits(match)).between(14, 19), passes_luhn(_digits(match)))


def _is_phone_number(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _iban_pattern() -> str:
    """Build the IBAN regex. Country-specific lengths are tried first to avoid consuming the next word."""
    country_patterns = "|".join(
        f"(?:{codes.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = r"[A-Z0-9]{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{country_patterns}|{fallback_pattern})(?![A-Za-z0-9])"


def _adjacent_number_pattern(pattern: str) -> str:
    return rf"(?=[0-9])(?<![A-Za-z0-9])(?:(?<=[0-9][ -]){pattern}(?![A-Za-z0-9])|{pattern}(?=[ -][0-9]))"


def _looks_random(match: Column) -> Column:
    """Rule out hyphenated words: require a digit next to a letter, or two capitals after a lowercase letter."""
    return match.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]{2}")


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


# These score high enough to meet the default threshold regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.7,
        ("ip", "address", "host", "client"),
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9]){13,}+", _is_card_number, 0.8, _CARD_CONTEXT_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.7,
        ("phone", "tel", "call", "mobile", "fax"),
        needs="+",
    ),
)
# IBANs and card numbers adjacent to other numbers. The rest need supporting context words:
# adjacent card numbers written in groups, US social security numbers, phone numbers without a
# country code, and keys or passwords in assignments.
MEDIUM_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "iban",
        _iban_pattern(),
        _is_iban,
        0.65,
        ("iban", "account", "bank", "compte", "konto", "cuenta"),
    ),
    Recognizer(
        "pan",
        _adjacent_number_pattern("[0-9]{14,19}+"),
        _is_card_number,
        0.55,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "pan",
        _adjacent_number_pattern(
            "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}+)"
        ),
        _is_card_number,
        0.35,
        (*_CARD_CONTEXT_WORDS, "amex", "cvc", "cvv", "exp"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.35,
        ("ssn", "social security"),
    ),
    Recognizer(
        "tel",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _is_phone_number,
        0.35,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:] ?["']?|: Bearer )[A-Za-z0-9_+-][A-Za-z0-9_/+-]{15,}+(?:\.[A-Za-z0-9_-]{16,}+)*+={0,2}""",
        _looks_random,
        0.35,
        ("token", "key", "apikey", "secret", "password", "passwd", "authorization"),
        needs="=:",
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + MEDIUM_CONFIDENCE_RECOGNIZERS


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans scoring at least ``min_score``, sorted by start offset, then recognizer order.

    Each span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``. Spans of
    different kinds may overlap. Null text yields an empty array.
    """
    candidates = F.concat(
        *(
            _match_spans(or_empty(text), recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def add_pii_spans(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the result of ``detect_pii_spans`` for each text."""
    return documents.withColumn(
        "spans", detect_pii_spans(F.col("text"), recognizers, min_score)
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and labelled with the kind of the first span.
    """
    text = F.col("text")

    def build_masked_text(
        spans: Column, ends: Column, substring: Callable[[Column, Column], Column]
    ) -> Column:
        def mask_span(span: Column, index: Column) -> Column:
            """Return the preceding text and placeholder, or null if the sorted ends show an earlier span overlaps."""
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                previous_end <= span["start"],
                F.concat(substring(previous_end, span["start"]), placeholder),
            )

        suffix = substring(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    def apply_masks(spans: Column) -> Column:
        ends = F.sort_array(spans["end"])
        masked_text = let(
            ends,
            lambda bound_ends: with_substrings(
                text, lambda substring: build_masked_text(spans, bound_ends, substring)
            ),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return documents.withColumn(
        "text", let(detect_pii_spans(text, recognizers, min_score), apply_masks)
    )


def _match_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per match, null for invalid matches. Offsets are derived from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(gap_start: Column, index: Column) -> Column:
            match = matches[index]
            start = gap_start + F.length(gaps[index])
            before = F.right(gaps[index], F.lit(CONTEXT_BEFORE))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_AFTER))
            score = let(
                F.concat_ws(" ", before, after),
                lambda context: _score_match(recognizer, context),
            )
            fields = (
                start,
                F.lit(rank),
                start + F.length(match),
                F.lit(recognizer.kind),
                score,
            )
            return F.when(recognizer.is_valid(match), F.struct(*fields))

        return F.transform(
            offsets(
                F.transform(
                    matches,
                    lambda match, index: F.length(gaps[index]) + F.length(match),
                )
            ),
            build_span,
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    has_required_char = F.exists(
        F.lit(list(recognizer.needs)), lambda character: text.contains(character)
    )
    spans = F.when(
        has_required_char,
        let(
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
            build_spans_if_matched,
        ),
    )
    return F.coalesce(spans.cast(_SPANS_SCHEMA), F.array().cast(_SPANS_SCHEMA))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def score_context(words: Sequence[str], weight: float) -> Column:
        if not words:
            return F.lit(0.0)
        alternatives = "|".join(rf"\Q{word}\E" for word in words)
        return F.when(
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"), weight
        ).otherwise(0.0)

    score = (
        recognizer.score
        + score_context(recognizer.context, SUPPORT)
        - score_context(NEGATIVE_CONTEXT_WORDS, DOUBT)
    )
    return F.round(F.least(score, F.lit(1.0)), 6)

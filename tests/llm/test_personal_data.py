"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples from standards."""

import re
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
import regex

from playtrace.llm import queries
from playtrace.llm.personal_data import (
    NEGATIVE_CONTEXT_WORDS,
    MEDIUM_CONFIDENCE_RECOGNIZERS,
    add_pii_spans,
    mask_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_records,
    with_clashing_columns,
)
from tests.rows import to_multiset, get_physical_plan

CARD = "4111111111111111"
ACCOUNT = "GB82 WEST 1234 5698 7654 32"
GROUPED_CARD = "4111 1111 1111 1111"
SECRET = "madeUP4theTESTS0/notAkey+1"


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(digits(match)[::-1])
    )
    return 14 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def is_account(match):
    iban = match.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


REFERENCE_VALIDATORS = {
    "iban": is_account,
    "pan": is_card,
    "ssn": lambda match: match[0] != "9"
    and match[:3] != "666"
    and all(map(int, match.split("-"))),
    "tel": REFERENCE_RULES["phone"][1],
    "secret": lambda match: re.search(r"[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z][A-Z]", match),
}


def reference_likely_spans(text):
    for rank, recognizer in enumerate(MEDIUM_CONFIDENCE_RECOGNIZERS, start=4):
        gaps = regex.split(recognizer.pattern, text)
        for i, match in enumerate(regex.finditer(recognizer.pattern, text)):
            context_words = set(
                regex.findall(r"\p{L}+", f"{gaps[i][-40:]} {gaps[i + 1][:20]}".lower())
            )
            has_positive_context, has_negative_context = (
                not context_words.isdisjoint(keywords)
                for keywords in (recognizer.context, NEGATIVE_CONTEXT_WORDS)
            )
            if (
                REFERENCE_VALIDATORS[recognizer.kind](match[0])
                and recognizer.score
                + 0.3 * has_positive_context
                - 0.2 * has_negative_context
                > 0.499
            ):
                yield match.start(), rank, f"{recognizer.kind}:{match.start()}:{match.end()}"


def reference_summary(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = (sum(span[1] == rank for span in spans) for rank in range(4))
    all_spans = ",".join(
        span[2] for span in sorted([*spans, *reference_likely_spans(text or "")])
    )
    return (
        *counts,
        sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
        all_spans,
    )


def test_spans_match_reference_patterns(spark, sample_logs, tmp_path):
    random = Random(1)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "𝔘",
        "1.2.3.4",
        "256",
        "0" * 11,
        CARD,
        "+1 (555) 010-",
        "7",
    ]
    fragments += [" order "]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.choices(fragments, k=random.randint(1, 14)))
            for _ in range(3000)
        ),
    ]
    fragments += [
        ACCOUNT,
        GROUPED_CARD,
        " card ",
        " SSN ",
        "078-05-1120",
        " call ",
        "555-010-4477",
        " key=",
        SECRET,
    ]
    texts += [
        "".join(random.choices([*fragments, *" " * 9], k=random.randint(1, 14)))
        for _ in range(3000)
    ]
    texts += pq.read_table(sample_logs / "sf0.01/documents.parquet")["text"].to_pylist()
    rows = [*enumerate(texts), (None, CARD), (None, CARD)]
    with_clashing_columns(corpus(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(actual))
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_summary(text)) for doc_id, text in rows
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        f"to {ACCOUNT}.": [("iban", 0.65)],
        f"IBAN: {ACCOUNT.replace(' ', '')}": [("iban", 0.95)],
        f"invoice {ACCOUNT}": [],
        f"IBAN {ACCOUNT[:-1]}3": [],
        "SSN 078-05-1120": [("ssn", 0.65)],
        "lessn 078-05-1120": [],
        "SSN 000-05-1120": [],
        "(555) 010-4477 is my mobile": [("tel", 0.65)],
        "call +1 (555) 010-4477": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        f"{CARD} {CARD}": [("pan", 0.55)] * 2,
        f"card {CARD[:-1]}2": [],
    }
    actual = collect_records(add_pii_spans(corpus(spark, enumerate(cases))))
    assert {
        row["text"]: [(span["kind"], span["score"]) for span in row["spans"]]
        for row in actual
    } == cases


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "𝔘 jo@example.com, 10.0.0.1\n": "𝔘 [EMAIL], [IP]\n",
        f"{CARD}.1.2.3.4x@example.com and {CARD}": "[EMAIL] and [CARD]",
        "+1 555 010.1.2.3@example.com!": "[PHONE]!",
        f"{CARD}+1 555 010 4477": "[CARD][PHONE]",
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": "IBAN [IBAN] BIC GEBABEBB",
        "IBAN ES9121000418450200051332 EUR": "IBAN [IBAN] EUR",
        f"card {GROUPED_CARD} 12/27": "card [PAN] 12/27",
        f"card {GROUPED_CARD.replace(' ', '-')} 123": "card [PAN] 123",
        f'API_TOKEN = "{SECRET}".': 'API_TOKEN = "[SECRET]".',
        f"Authorization: Bearer {SECRET}": "Authorization: Bearer [SECRET]",
        **{
            text: text
            for text in ("the key: one-step-after-another", f"digest={SECRET}")
        },
    }
    masked = mask_personal_data(with_clashing_columns(corpus(spark, enumerate(cases))))
    assert to_multiset(masked) == to_multiset(
        with_clashing_columns(corpus(spark, enumerate(cases.values())))
    )
    assert mask_personal_data(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("a" * 10**6 + " @", None),
        ("1" * 10**6, None),
        ("x@" + "a." * 10**5, "[EMAIL]."),
        ("é 1.2.3.4;" * 20_000, "é [IP];" * 20_000),
    ],
    ids=["letters", "digits", "labels", "spans"],
)
def test_long_repetitive_inputs_do_not_hang_or_overflow_the_stack(spark, text, masked):
    assert mask_personal_data(corpus(spark, [(1, text)])).first().text == (
        masked or text
    )

"""All addresses, numbers and tokens in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, read_texts, write_corpus
from trailset.llm.pii import Recognizer, find_personal_data
from trailset.llm.queries import personal_data


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_matches_reference_search(spark, data_dir: str) -> None:
    expected = []
    for doc_id, text in read_texts(data_dir):
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, validator)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
            if validator(match.group())
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(
                span
                for span in row[-1].split(",")
                if span.partition(":")[0] in REFERENCE_PATTERNS
            ),
        )
        for row in collect_sorted_rows(personal_data(spark, data_dir).drop("scores"))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def collect_pii_spans(spark, texts: list[str]) -> list[list[tuple[str, str, float]]]:
    rows = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.pii_spans
        ]
        for row in rows
    ]


def test_query_matches_reference_search(spark, corpus):
    assert_matches_reference_search(spark, corpus)


def test_adjacent_and_overlapping_matches(spark, tmp_path):
    fragments = [*"@.-_+ ()\n🙂éa07", "x@y.zz", "10.0.0.255", "256", "0000000000001"]
    fragments += ["4111 1111 1111 1111", "+1 555 010-0199"]
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 40)))) for n in range(3000)
    ]
    assert_matches_reference_search(spark, write_corpus(tmp_path, rows, [], []))


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00", 0.85)
        ],
        "IBAN GB82WEST12345698765432": [("iban", "GB82WEST12345698765432", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "4111111111111111": [("card", "4111111111111111", 0.65)],
        "Visa: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "order 4111111111111111": [("card", "4111111111111111", 0.35)],
        "Visa: 4111111111111112": [],
        "card 4111 1111 1111 1111 1226": [("pan", "4111 1111 1111 1111", 0.75)],
        "routing 123456780": [("routing", "123456780", 0.65)],
        "routing 123456781 or just, far away from any telling word, 123456780": [],
        "219-09-9999 is the SSN": [("ssn", "219-09-9999", 0.75)],
        "part 219-09-9999": [],
        "SSN 000-09-9999": [],
        'api_token = "a1b2c3d4e5f6a7b8c9d0e1f2"': [
            ("secret", "a1b2c3d4e5f6a7b8c9d0e1f2", 0.65)
        ],
        "commit a1b2c3d4e5f6a7b8c9d0e1f2": [],
    }
    assert dict(zip(cases, collect_pii_spans(spark, list(cases)))) == cases


def test_context_window_extends_past_adjacent_matches(spark):
    phones = ["415-555-0132", "415-555-0133", "415-555-0134", "415-555-0135"]
    ssns = ["219-09-9999", "219-09-9998"]
    assert collect_pii_spans(
        spark, [f"Phone: {', '.join(phones)}", f"{', '.join(ssns)} (SSN)"]
    ) == [
        [("national_phone", phone, 0.75) for phone in phones[:3]],
        [("ssn", ssn, 0.75) for ssn in ssns],
    ]


def test_score_uses_context_window_around_each_span(spark):
    rng = random.Random(8)
    recognizer = Recognizer("digit", "[0-9]", score=0.5, context="pin", certain=True)
    fragments = ["7", "7" * 15, " ", "🙂", "é", "pin", "order"]
    docs_df = make_documents_df(
        spark,
        [
            (n, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
            for n in range(200)
        ],
    )
    for row in find_personal_data(docs_df, recognizers=[recognizer]).collect():
        assert len(row.pii_spans) == row.text.count("7")
        for span in row.pii_spans:
            words = re.findall(
                "[a-zé]+", f"{row.text[: span.start][-40:]} {row.text[span.end :][:20]}"
            )
            assert span.score == round(
                0.5 + 0.35 * ("pin" in words) - 0.3 * ("order" in words), 6
            )


def test_pathological_inputs_do_not_overflow_or_hang(spark):
    size = 200_000
    texts = [
        "1" * size,
        "1 " * size,
        "a" * size + "@",
        "+1" + " " * size,
        "a@b" + ".c" * size,
        "x@y.zz " * 30_000,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [
        0,
        0,
        0,
        0,
        1,
        30_000,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, odd_corpus, capsys):
    personal_data(spark, odd_corpus).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_detects_ipv6_addresses_and_national_phone_numbers(spark):
    cases = {
        "from 2001:db8:0:1:2:3:ff00:42.": [("ipv6", "2001:db8:0:1:2:3:ff00:42")],
        "[2001:db8::7]:80 and 2001:db8:1::": [
            ("ipv6", "2001:db8::7"),
            ("ipv6", "2001:db8:1::"),
        ],
        "at 12:30:45 take x[1::2], std::bad or 00:1a:2b:3c:4d:5e": [],
        "1::2::3, 1:2:::3, :1:2::3 and 1:2:3:4:5:6:7:8:9": [],
        ":" * 50_000: [],
        "call (415) 555-0132": [("national_phone", "(415) 555-0132")],
        "Fax: 415.555.0132.": [("national_phone", "415.555.0132")],
        "part 415-555-0132": [],
        "call 115-555-0132, or call 415-555-01320": [],
        "call +1 (415) 555-0132": [("phone", "+1 (415) 555-0132")],
        "call +1-415-555-0132": [("phone", "+1-415-555-0132")],
    }
    rows = find_personal_data(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.pii_spans]
        for row in rows
    } == cases

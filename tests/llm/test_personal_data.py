"""Personal data against a plain reading of the patterns. All numbers and addresses are made up for the tests."""

import random
import re

import pytest

from marketstats.llm import personal_data


def luhn(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(map(int, "".join(map(str, doubled)))) % 10 == 0


def expected_plain(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] if all(int(x) <= 255 for x in m.group().split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        found += [("card", *m.span())] if 13 <= len(digits) <= 19 and luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15 else []
    return found


def test_plain_spans_equal_the_patterns_on_random_texts():
    pick = random.Random(4)
    for _ in range(20_000):
        text = "".join(pick.choices("0123456789@+-. ()aZé\n", k=pick.randint(0, 60)))
        assert [x[:3] for x in personal_data.plain_spans(text)] == expected_plain(text)


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("+1 (202) 555-0143 5105105105105100", "phone", "+1 (202) 555-0143"),
        ("+1 (202) 555-0143 5105105105105100", "card", "5105105105105100"),
        ("pay to IBAN DE89 3704 0044 0532 0130 00 NOW", "iban", "DE89 3704 0044 0532 0130 00"),
        ("please call (202) 555-0143 today", "phone", "(202) 555-0143"),
        ("her social security number is 123-45-6789", "ssn", "123-45-6789"),
        ("the server 2600:1f18::5 answers", "ip", "2600:1f18::5"),
    ],
)
def test_further_spans(text, kind, span):
    start = text.index(span)
    assert (kind, start, start + len(span)) in [x[:3] for x in personal_data.spans_of(text)]


@pytest.mark.parametrize(
    "text",
    [
        "order 202 555 0143",
        "part 123-45-6789",
        "IBAN DE88 3704 0044 0532 0130 00",
        "at 12:30:45 in std::vector or a::b",
        "4111 1111 1111 1112 and 1.2.3.256",
        "name@host",
        "9" * 100_000,
        "a" * 100_000,
        "",
        None,
    ],
)
def test_what_is_no_personal_data(text):
    assert personal_data.spans_of(text) == []


def test_columns(spark):
    rows = [(1, "mail a.b@example.com or +1 202 555 0143.", "x"), (1, None, "y"), (None, "", "z")]
    texts = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    found = texts.select(personal_data.find("text").alias("found"), personal_data.masked("text").alias("masked"))
    spans, masked = zip(*found.collect(), strict=True)
    assert [[x.kind for x in own] for own in spans] == [["email", "phone"], [], []]
    assert masked == ("mail [EMAIL] or [PHONE].", None, "")
    assert texts.limit(0).select(personal_data.find("text")).count() == 0

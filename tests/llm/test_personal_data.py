"""Personal data: all names and numbers here are made up for the tests."""

import re
import time

import pytest

from sensorkit.llm.personal_data import find_personal_data, luhn, mask_personal_data, personal_spans, remainder_97

CARD = "4111 1111-1111 1111"
PIECES = ["a.b+c@mail-1.example.com", "@", "x@y", "x@y.z.", "1.2.3.4.5.6.7.8", "10.0.0.256", "000010.1.1.1", CARD, CARD[:-1] + "2", "+1 (555) 555-0123", "+12", "+1 --", " ", "é", "\n", "7", "-", "."]


def plain(text):
    """The base kinds by their patterns alone."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits(m)[::-1])) % 10 == 0),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted(((m.start(), m.end(), k) for k, p, ok in kinds for m in re.finditer(p, text) if ok(m[0])), key=lambda s: s[0])


def test_base_kinds_equal_plain_patterns():
    texts = [a + b + c + d for a in PIECES for b in PIECES for c in PIECES[::2] for d in PIECES[1::3]]
    for text in texts:
        assert [s[:3] for s in personal_spans(text) if s[2] in ("email", "ip", "card", "phone")] == plain(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert remainder_97("GB82WEST12345698765432") and not remainder_97("GB82WEST12345698765433")


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("Pay to GB82 WEST 1234 5698 7654 32 please", ["iban"]),
        ("Pay to GB82 WEST 1234 5698 7654 33 please", []),
        ("Phone: 0301 2345678", ["local_phone"]),
        ("Part 0301 2345678", []),
        ("SSN 123-45-6789", ["social_security"]),
        ("Room 123-45-6789", []),
    ],
)
def test_checks_and_context_decide(text, kinds):
    assert [s[2] for s in personal_spans(text)] == kinds


def test_context_changes_scores():
    score = lambda text: personal_spans(text)[0][3]
    assert score("server 10.1.2.3") > score("10.1.2.3") > score("version 10.1.2.3") >= 0.5


def test_masking():
    assert mask_personal_data(f"To me@example.com, {CARD}.") == "To <email>, <card>."


def test_long_texts_take_time_in_proportion():
    begin = time.monotonic()
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+1" + " " * 1_000_000, "a@b.c " * 100_000, "me@" * 300_000, "GB82 WEST 1234 5698 7654 32, " * 20_000):
        personal_spans(text)
    assert time.monotonic() - begin < 30


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "me@example.com", 3), (None, "me@example.com", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = find_personal_data(docs).collect()
    assert [(r.doc_id, [s.kind for s in r.spans]) for r in found] == [(1, []), (2, []), (None, ["email"]), (None, ["email"])]
    assert find_personal_data(docs.limit(0)).collect() == []

"""All personal data below is made up for these tests."""

import random
import re

from catbayes.llm.private_data import BASE_KINDS, luhn_valid, private_spans, with_private_spans


def by_regex(text):
    """The base kinds by plain leftmost searches."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), m.end(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and luhn_valid(digits):
            found.append((m.start(), m.end(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def base(text):
    return [s for s in private_spans(text) if s[2] in BASE_KINDS]


def test_base_kinds_equal_plain_searches():
    rng = random.Random(5)
    parts = ["a.b@c", "@", ".", "x@y.example", "1.2.3.4", "300.1.1.1", "+", "+1 (555) 555-0100", " ", "-", "7",
             "4111 1111 1111 1111", "4111111111111111", "é", "..", "0", "a", "\n", "1.1.1.1.1.1.1.1.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert base(text) == by_regex(text), text


def test_further_kinds():
    text = ("see ftp://joe:pass1@host.example/x or http://host.example/y; IBAN: GB82 WEST 1234 5698 7654 32, "
            "IBAN GB00WEST12345698765432; password=abc12345 token: word")
    assert [(k, text[a:b]) for a, b, k in private_spans(text) if k not in BASE_KINDS] == [
        ("url", "ftp://joe:pass1@host.example/x"), ("account", "GB82 WEST 1234 5698 7654 32"),
        ("secret", "abc12345")]


def test_words_between_cue_and_account_number():
    number = "GB82 WEST 1234 5698 7654 32"
    for cue in ("account number: ", "IBAN no. ", "Kontonummer ", "Account number is ", "account no. (IBAN): ", "IBAN "):
        text = f"My {cue}{number}, thanks"
        assert [(k, text[a:b]) for a, b, k in private_spans(text) if k == "account"] == [("account", number)], cue
    assert not [s for s in private_spans("account number: GB00 WEST 1234 5698 7654 32") if s[2] == "account"]
    assert not [s for s in private_spans(f"account of what we did in May {number}") if s[2] == "account"]


def test_long_digit_runs():
    assert base("9" * 10_000 + ".1.1.1") == []
    assert base("0" * 5000 + "1.1.1.1") == [(0, 5007, "ip")]


def test_odd_rows(odd_docs, no_docs):
    found = with_private_spans(odd_docs)
    assert found.columns == [*odd_docs.columns, "private_spans"]
    assert [r.private_spans for r in found.collect()] == [[]] * odd_docs.count()
    assert with_private_spans(no_docs).count() == 0

import random
import re
from collections import Counter

from catbayes.llm.line_quality import judge, line_fails, with_line_quality

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_statistics_equal_their_definitions():
    rng = random.Random(3)
    parts = ["a ", "b ", "é\xa0", " ", "\n", "a b\n", "\x0b", "# ", "<|> ", "\x1c", "c. "]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 150)))
        assert judge(text)[:6] == by_definition(text)


def test_lines():
    assert line_fails("Home | News | Sports | Contact")
    assert line_fails("Please enable JavaScript to continue")
    assert line_fails("word " * 40)
    assert not line_fails("A plain sentence about a cookie.")
    assert not line_fails("A heading")
    assert not line_fails("")


def test_lines_of_symbols():
    """The garbled words are made up for this test."""
    assert line_fails("Gar*** bled,&&& wor### ds$$$ with, com%%% mas.***")
    assert line_fails("*** ### ***")
    assert not line_fails("Research & development cost $5, or 20% of sales, in C# and F# projects.")
    assert not line_fails("# Heading")
    garbled = "\n".join(f"W{i}*** a{i},&&& b{i}### c{i}.$$$ d{i}%%%" for i in range(20))
    plain = "\n".join(f"W{i} a{i}, b{i} & c{i}. d{i}" for i in range(20))
    bad, good = dict(zip(NAMES, judge(garbled))), dict(zip(NAMES, judge(plain)))
    assert good["kept"] and not bad["kept"] and not bad["base_failed"]


def test_documents_that_lose_too_much_are_rejected():
    prose = "\n".join(f"Item{i} was a{i} b{i} c{i} and d{i}." for i in range(12))
    menu = " | ".join(f"Item{i}" for i in range(200))
    good, bad = dict(zip(NAMES, judge(prose))), dict(zip(NAMES, judge(f"{prose}\n{menu}")))
    assert good["kept"] and not bad["kept"] and not bad["base_failed"]
    assert judge(f"{prose}\nHome | News | Contact")[8] == prose


def test_odd_rows(odd_docs, no_docs):
    rows = with_line_quality(odd_docs).orderBy("text").collect()
    assert rows[0].line_quality.n_words == 0 and not rows[0].line_quality.kept
    assert not any(r.line_quality.kept for r in rows)
    assert with_line_quality(no_docs).count() == 0

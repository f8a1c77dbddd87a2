"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text reports anchors: at-signs, digits, plus
signs, address schemes and words that announce an identifier.  Around each
anchor a small deterministic parser fixes the boundaries of the candidate and
validates it, so text without anchors costs no more than the pass itself.

Kinds, in the order in which spans with the same start are listed:

``email``    local part, ``@`` and a dotted domain
``ip``       four dotted numbers of at most 255
``card``     14 to 19 digits, single blanks or hyphens between, Luhn-valid
``phone``    ``+`` and 10 to 15 digits with blanks, brackets, dots, hyphens
``url``      an address whose authority holds ``user:password@``
``account``  an IBAN (mod 97) after a word such as "IBAN" or "account"
``secret``   the value assigned to "password", "token", "api_key", ...

Matches of a kind are leftmost and never overlap; a candidate that fails its
validation is dropped and the search goes on behind it.  Null and empty texts
have no spans.  Offsets count code points; the end is exclusive.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catbayes.llm.texts import per_text

KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
BASE_KINDS = KINDS[:4]
ACCOUNT_CUES = ("iban", "account", "konto", "compte", "cuenta")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AUTHORITY = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:[/?#][^\s\"'<>]*)?")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}\Z")
#: Up to three words such as "number" or "no." may follow the cue.
IBAN = re.compile(r"[\s:=#.()]{0,4}(?:[^\W\d_]{1,12}[\s:=#.()]{1,4}){0,3}?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
ASSIGNED = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;]{8,})")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("@", "at")
    found.add_word("+", "plus")
    found.add_word("://", "scheme")
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for spelling in (cue, cue.upper(), cue.capitalize()):
                found.add_word(spelling, kind)
    found.make_automaton()
    return found


def luhn_valid(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(written: str) -> bool:
    compact = written.replace(" ", "")
    moved = compact[4:] + compact[:4]
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def private_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in ``text``, by start and kind."""
    spans = []
    done = dict.fromkeys(KINDS, 0)  # per kind: where its next match may start

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, anchor in anchors().iter(text):
        if anchor == "digit":
            if last >= done["ip"] and (last == done["ip"] or not "0" <= text[last - 1] <= "9") \
                    and (m := IP.match(text, last)):
                parts = [x.lstrip("0") or "0" for x in m.groups()]
                take("ip", last, m.end(), all(len(x) < 4 and int(x) <= 255 for x in parts))
            if last >= done["card"] and (m := CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", last, m.end(), 14 <= len(digits) <= 19 and luhn_valid(digits))
        elif anchor == "at":
            start = last
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                take("email", start, m.end())
        elif anchor == "plus":
            if last >= done["phone"] and (m := PHONE.match(text, last)):
                take("phone", last, m.end(), 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif anchor == "scheme":
            scheme = SCHEME.search(text, max(done["url"], last - 18), last - 2)
            if scheme and (m := AUTHORITY.match(text, last + 1)):
                take("url", scheme.start(), m.end())
        elif last >= done[anchor]:
            m = (IBAN if anchor == "account" else ASSIGNED).match(text, last + 1)
            if m and anchor == "account":
                take(anchor, m.start(1), m.end(1), iban_valid(m[1]))
            elif m and any(c.isdigit() for c in m[1]):
                take(anchor, m.start(1), m.end(1))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_find = per_text(
    lambda text: ([{"kind": k, "start": a, "end": b} for a, b, k in private_spans(text)],),
    {"spans": pa.list_(SPAN)}, "struct<spans:array<struct<kind:string,start:bigint,end:bigint>>>")


def with_private_spans(docs: DataFrame, text: str = "text", into: str = "private_spans") -> DataFrame:
    """``docs`` with the personal data of each text as an array of
    (kind, start, end) in column ``into``.  A column of that name is replaced;
    all others stay as they are."""
    return docs.withColumn(into, _find(F.col(text))["spans"])


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the four base kinds, a digest of their spans
    and the list of all spans, each written ``kind:start:end``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    listed = with_private_spans(docs).select("doc_id", "private_spans")
    of = lambda kinds: F.filter("private_spans", lambda s: s["kind"].isin(*kinds))
    as_text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return listed.select(
        "doc_id",
        *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(as_text(of(BASE_KINDS)), 256).alias("base_sha256"),
        as_text(F.col("private_spans")).alias("spans"))

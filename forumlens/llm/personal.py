"""Find personal data, also where it is disguised.

A text is first searched as it stands. Then a transducer rewrites disguises:
full-width and look-alike characters become plain ones, spoken digits become
digits, and "at" and "dot", in brackets or spoken in an address, become signs. Each normalised character remembers the source span
it came from, so what is found in the normalised text maps back to positions of
the original. Spans of the plain search always stay; the normalised search adds
those that overlap none of their kind.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only, so that a long one takes linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones, each above its double.
_LOOKS = ("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
          "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXovp")


def _plain_characters() -> dict[int, str]:
    """One plain character for each look-alike, compatibility form and foreign digit."""
    table = {ord(a): b for a, b in zip(*_LOOKS, strict=True)}
    for code in (*range(0x0600, 0x1A00), *range(0x2000, 0x3400), *range(0xFE00, 0xFFF0), *range(0x1D400, 0x1D800)):
        digit = unicodedata.decimal(chr(code), None)
        form = unicodedata.normalize("NFKC", chr(code)) if digit is None else str(digit)
        if len(form) == 1 and "!" <= form <= "~":
            table[code] = form
    return table


_PLAIN = _plain_characters()
_DIGITS = {word: str(i) for i, word in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0", "plus": "+"}
_NUMBER = "|".join(_DIGITS) + "|[0-9]"
_GAPS = "\u00ad\u200b-\u200d\u2060\ufeff"
#: Domain endings that make spoken words an address; endings that are common words are left out.
_SPOKEN_ENDS = "com|org|net|edu|gov|mil|info|biz|io|ai|app|dev|eu|uk|us|ca|au|nz|ie|de|fr|es|pt|nl|be|ch|se|dk|fi|pl|cz|ru|ua|jp|cn|kr|br|mx|ar|cl|za"
_DISGUISE = re.compile(
    rf"(?P<digits>(?<![a-z0-9])(?:{_NUMBER})(?:[\x20,-]*(?:{_NUMBER}))+(?![a-z]))"
    rf"|(?P<gap>[{_GAPS}]+)"
    r"|(?P<at>(?:(?<!\x20)\x20++)?[\[({<]\x20*(?:at|@)\x20*[\])}>]\x20*)"
    r"|(?P<dot>(?:(?<!\x20)\x20++)?[\[({<]\x20*(?:dot|\.)\x20*[\])}>]\x20*|(?<=[0-9])\x20+dot\x20+(?=[0-9]))"
    r"|(?P<address>(?<![a-z0-9._%+-])[a-z0-9._%+-]+(?:\x20+at\x20+|@)[a-z0-9-]+"
    r"(?:(?:\x20+dot\x20+|\.)[a-z0-9-]+)*\x20+dot\x20+" + rf"(?:{_SPOKEN_ENDS})\b)", re.IGNORECASE)
_SIGN = re.compile(r"\x20+(at|dot)\x20+", re.IGNORECASE)
_ODD = {*map(chr, _PLAIN), "\u00ad", "\u200b", "\u200c", "\u200d", "\u2060", "\ufeff"}
_BRACKET = re.compile(r"[\[({<]\x20*(?:at|@|dot|\.)\x20*[\])}>]", re.IGNORECASE)
_SPOKEN = re.compile(rf"(?:{'|'.join(_DIGITS)})[\x20,-]*(?:{_NUMBER})|[0-9][\x20,-]*(?:{'|'.join(_DIGITS)})"
                     r"|\x20dot\x20", re.IGNORECASE)


def may_be_disguised(text: str) -> bool:
    """A quick look for anything that :func:`normalise` would rewrite to an effect."""
    return (bool(_SPOKEN.search(text)) or bool(_BRACKET.search(text))
            or not text.isascii() and not _ODD.isdisjoint(text))


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str):
    """Leftmost non-overlapping addresses, sought from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum()
                                or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier written plainly."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """Undo disguises; character i of the result stands for source[starts[i]:ends[i]]."""
    plain = text.translate(_PLAIN)
    out, starts, ends = [], [], []

    def put(piece: str, start: int, end: int) -> None:
        out.append(piece)
        starts.extend([start] * len(piece))
        ends.extend([end] * len(piece))

    def copy(start: int, end: int) -> None:
        out.append(plain[start:end])
        starts.extend(range(start, end))
        ends.extend(range(start + 1, end + 1))

    done = 0
    for m in _DISGUISE.finditer(plain):
        copy(done, m.start())
        done = m.end()
        if m["digits"]:
            if m[0].replace(" ", "").replace("-", "").isdigit():
                copy(*m.span())
                continue
            for part in re.finditer(_NUMBER, m[0], re.IGNORECASE):
                put(_DIGITS.get(part[0].lower(), part[0]), m.start() + part.start(), m.start() + part.end())
        elif m["gap"]:
            continue
        elif m["address"]:
            at = m.start()
            for sign in _SIGN.finditer(plain, m.start(), m.end()):
                copy(at, sign.start())
                put("@" if sign[1].lower() == "at" else ".", *sign.span())
                at = sign.end()
            copy(at, m.end())
        else:
            put("@" if m["at"] else ".", *m.span())
    copy(done, len(plain))
    return "".join(out), starts, ends


def find_personal(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(plain spans, all spans), each sorted by start, then kind as in ``KINDS``."""
    def place(span):
        return span[1], KINDS.index(span[0])

    base = find_plain(text)
    spans = list(base)
    if may_be_disguised(text):
        normal, starts, ends = normalise(text)
        for kind, a, b in find_plain(normal) if normal != text else ():
            start, end = starts[a], ends[b - 1]
            if not any(k == kind and s < end and start < e for k, s, e in base):
                spans.append((kind, start, end))
    return sorted(base, key=place), sorted(spans, key=place)


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType())]))


@F.arrow_udf(T.StructType([T.StructField("plain", _SPANS), T.StructField("spans", _SPANS)]))
def personal_spans(texts: pa.Array) -> pa.Array:
    """Column of the spans found in a text column; code points, end exclusive.

    Null and empty texts have no spans.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    both = [find_personal(t.as_py() or "") for t in texts]
    columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found[i]]
                         for found in both], span) for i in (0, 1)]
    return pa.StructArray.from_arrays(columns, ["plain", "spans"])


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of the table ``documents``.

    Returns doc_id, the plainly written identifiers by kind, a digest of their
    positions, and all spans, disguised ones included, as kind:start:end.
    """
    found = load_table(spark, data_dir, "documents").select("doc_id", personal_spans("text").alias("found"))
    plain = F.col("found.plain")
    return found.select(
        "doc_id", *[_count(plain, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found.spans")).alias("spans"))

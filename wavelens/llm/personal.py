"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words adjust their score."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import text_blocks

#: Kinds whose form alone tells them, then kinds that a nearby word or a fixed grouping has to support; spans are listed in this order.
PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, "iban", "grouped_card", "social_security", "local_phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Possessive repeats and the look-behind keep long runs of digits linear; they match what plain repeats would.
IP = r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![\w+.-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![\w.-])"
#: Digits of each group in which cards are printed.
CARD_GROUPS = ((4, 4, 4, 4), (4, 6, 5))

#: Where a score starts: above the threshold for what a checksum or an unmistakable form confirms.
START = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.7, "grouped_card": 0.6, "social_security": 0.3, "local_phone": 0.3}
#: Words that make a kind more likely, and words that tell of another number, with what each adds.
FOR, AGAINST = 0.3, -0.3
SUPPORT = {
    "email": ("email", "mail", "contact", "contacto", "kontakt"),
    "ip": ("ip", "address", "server", "host", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "carte", "tarjeta", "karte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono", "llame", "appelez"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "social_security": ("ssn", "social", "security"),
}
SUPPORT |= {"grouped_card": SUPPORT["card"], "local_phone": SUPPORT["phone"]}
OTHER_NUMBERS = ("order", "invoice", "isbn", "issn", "version", "serial", "part", "ticket", "build")
#: Characters before and after a span in which such words count, and the least score of a span that is reported.
BEFORE, AFTER, THRESHOLD = 40, 20, 0.5


class Span(NamedTuple):
    """Where a text has personal data, in characters, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others: from the right, every second one doubled."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's two check digits fit: letters count from ten, the first four characters go last."""
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ backwards, so that a long word without one costs nothing."""
    domain, free, at = re.compile(DOMAIN).match, 0, text.find("@")
    while at >= 0:
        found = domain(text, at + 1)
        start = free + len(text[free:at].rstrip(LOCAL_PART)) if found else at
        free = at + 1
        if start < at:
            yield start, found.end()
            free = found.end()
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers whose check digits fit; capital words that follow one are taken off."""
    for m in re.finditer(IBAN, text):
        words = m[0].split(" ")
        for last in range(len(words), 0, -1):
            whole = " ".join(words[:last])
            if 15 <= len(whole.replace(" ", "")) <= 34 and mod97(whole.replace(" ", "")):
                yield m.start(), m.start() + len(whole)
                break


def _grouped_cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Card numbers in their printed groups within a longer row of numbers."""
    groups = [(start + m.start(), start + m.end()) for m in re.finditer("[0-9]+", text[start:end])]
    k = 0
    while k < len(groups):
        for sizes in CARD_GROUPS:
            part = groups[k : k + len(sizes)]
            if tuple(b - a for a, b in part) == sizes and luhn(_digits(text[part[0][0] : part[-1][1]])):
                yield part[0][0], part[-1][1]
                k += len(sizes) - 1
                break
        k += 1


def find_spans(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """The personal data of one text, by kind and place.  ``PLAIN`` kinds are found wherever their form is right."""
    plain = [("email", *x) for x in _emails(text)]
    plain += [("ip", *m.span()) for m in re.finditer(IP, text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m.groups())]
    grouped = []
    for m in re.finditer(CARD, text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                plain.append(("card", *m.span()))
            elif len(digits) > 15:
                grouped += [("grouped_card", *x) for x in _grouped_cards(text, *m.span())]
    plain += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= len(_digits(m[0])) <= 15]

    taken = sorted((a, b) for _, a, b in plain)
    ends = [0]
    for _, b in taken:
        ends.append(max(ends[-1], b))

    others = [("iban", *x) for x in _ibans(text)] + grouped
    others += [("social_security", *m.span()) for m in re.finditer(SOCIAL_SECURITY, text)]
    others += [("local_phone", *m.span()) for m in re.finditer(LOCAL_PHONE, text) if 7 <= len(_digits(m[0])) <= 12]
    # A span of the other kinds must not touch a plain one.
    found = plain + [x for x in others if ends[bisect_left(taken, (x[2],))] <= x[1]]
    scored = (Span(*x, _score(text, *x)) for x in found)
    return sorted((x for x in scored if x.score >= threshold or x.kind in PLAIN), key=lambda x: (KINDS.index(x.kind), x.start))


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = set(re.findall(r"[^\W\d_]+", f"{text[max(0, start - BEFORE) : start]} {text[end : end + AFTER]}".lower()))
    score = START[kind] + FOR * (not near.isdisjoint(SUPPORT[kind])) + AGAINST * (not near.isdisjoint(OTHER_NUMBERS))
    return round(min(max(score, 0.0), 1.0), 2)


def _masked(text: str, spans: list[Span], threshold: float) -> str:
    """The text with each span replaced by its kind in angle brackets; of spans that overlap, the first names them all."""
    parts, free = [], 0
    for x in sorted((x for x in spans if x.score >= threshold), key=lambda x: (x.start, -x.end)):
        if x.start >= free:
            parts += [text[free : x.start], f"<{x.kind}>"]
        free = max(free, x.end)
    return "".join([*parts, text[free:]])


def find_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The personal data of every text: ``spans`` and the text with them ``masked``.

    E-mail and internet addresses, card numbers that pass their check digit and
    international phone numbers are always in ``spans``, with their scores;
    those under ``threshold``, such as the number of an order, stay readable in
    ``masked``.  Account numbers (IBAN), cards inside longer rows of numbers, US
    social security numbers and local phone numbers are listed from the
    threshold on, unless they touch one of the former.

    One row per input row, repeated ones included, with the id and these two
    columns only.  A null or empty text has no spans and an empty masked text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                whole = data.tobytes()
                texts = [whole[a:b].decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                found = [find_spans(x, threshold) for x in texts]
                masked = [_masked(x, y, threshold) for x, y in zip(texts, found, strict=True)]
                spans = pa.array([[y._asdict() for y in x] for x in found], kind)
                yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "spans": spans, "masked": pa.array(masked, pa.string())})

    picked = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    span = "struct<kind: string, start: long, end: long, score: double>"
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, spans array<{span}>, masked string"
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data: counts by kind, all spans, and a digest of those told by their form."""
    found = find_personal_data(spark, spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PLAIN),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(*PLAIN))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )

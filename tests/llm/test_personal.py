"""Personal data against the plain patterns.  All addresses, numbers and names are made up for the test."""

import random
import re

from wavelens.llm.personal import PLAIN, find_personal_data, find_spans, luhn, mod97, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans string, masked string, id long"


def docs(spark, texts):
    return spark.createDataFrame([(k, x, "", "", 0) for k, x in enumerate(texts)], SCHEMA)


def plain_spans(text):
    def sound(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True, "ip": all(int(x) < 256 for x in found.split(".")) if kind == "ip" else False,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
        }[kind]

    return [(kind, *m.span()) for kind, x in PATTERNS.items() for m in re.finditer(x, text or "") if sound(kind, m[0])]


def test_plain_kinds_match_their_patterns(spark):
    rng = random.Random(2)
    pieces = ["a@b.c_d@e.f", "x@y@z.org", "@a.b", "q@w.", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.2.3.4", "4111 1111-1111 1111", "4111111111111112",
              "+49 (30) 1234-567", "+1", "+1 2 .", "7" * 40, "é", " ", "\n", "-", ".", "9", "_", "+", "@"]
    texts = [None, "", "a" * 900, "1" * 900, "a@" * 900, "+1 " * 900, "AB12 " * 900]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(500)]
    found = find_personal_data(spark, docs(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert [(x.kind, x.start, x.end) for x in row.spans if x.kind in PLAIN] == plain_spans(text), text[:200]


def test_very_long_texts_take_no_longer_for_their_length():
    # The plain patterns would try every start of such a word, with the square of its length.
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "+1 " * 10**5, "AB12 " * 10**5, "1.1." * 10**5):
        assert len(find_spans(text)) <= 10**5


def test_context_and_checksums_decide_on_the_others(spark):
    cases = {
        "my IBAN is DE89 3704 0044 0532 0130 00 AND": (["iban"], "my IBAN is <iban> AND"),
        "DE88 3704 0044 0532 0130 00": ([], None),
        "SSN: 123-45-6789.": (["social_security"], "SSN: <social_security>."),
        "part 123-45-6789": ([], None),
        "please call 555-123-4567 today": (["local_phone"], "please call <local_phone> today"),
        "rows 555-123-4567": ([], None),
        "2024 4111 1111 1111 1111 1299": (["grouped_card"], "2024 <grouped_card> 1299"),
        "order 4111111111111111": (["card"], None),
        "card 4111111111111111": (["card"], "card <card>"),
        "é jo@example.org, 10.0.0.1": (["email", "ip"], "é <email>, <ip>"),
        "": ([], None),
    }
    found = find_personal_data(spark, docs(spark, list(cases))).orderBy("doc_id").collect()
    assert {x: ([y.kind for y in z.spans], z.masked) for x, z in zip(cases, found, strict=True)} == {
        x: (kinds, x if masked is None else masked) for x, (kinds, masked) in cases.items()
    }


def test_check_digits():
    assert luhn("79927398713") and not luhn("79927398710")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_report_counts_and_empty_table(spark, scratch):
    docs(spark, ["a@b.c 10.0.0.1 d@e.f", None]).write.parquet(f"{scratch}/documents.parquet")
    first, second = personal_data_report(spark, scratch).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 1, 0, 0)
    assert first.spans == "email:0:5,email:15:20,ip:6:14" and second.spans == ""
    assert find_personal_data(spark, docs(spark, [])).count() == 0

"""Tokens, languages, secrets, urls, benchmark leaks and transcripts over small invented texts."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken

from wavelens.llm.languages import identify, learn
from wavelens.llm.leaks import find_leaks
from wavelens.llm.secrets import scan
from wavelens.llm.tokens import SPLIT, VOCABULARY, decode_tokens, encode, read_ranks
from wavelens.llm.transcripts import learn_speakers, parse_transcripts
from wavelens.llm.urls import judge

SCHEMA = "doc_id long, text string, tokens string, matches string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def docs(spark, texts):
    return spark.createDataFrame([(k, x, "", "") for k, x in enumerate(texts)], SCHEMA)


def test_tokens_match_tiktoken_and_decode(spark, vocabulary):
    texts = [None, "", " ", "Hello  world's\n\n 123", "ab" * 20_000, "a" * 9001, "déjà — 漢字 🙂", "<|endoftext|>", "x" + " " * 3000 + "y"]
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
    found = decode_tokens(spark, encode(spark, docs(spark, texts), vocabulary, decode=True), vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert np.frombuffer(row.tokens, "<u4").tolist() == own.encode_ordinary(text or "")
        assert row.text == bytes(row.decoded).decode() == (text or "")
    assert encode(spark, docs(spark, []), vocabulary).count() == 0


def test_secrets(spark, vocabulary):
    # All credentials are made up for the test.
    cases = {
        'é Api_Key = "abc123" and token: xy': [("assign", 2, 19)],
        "AKIA" + "Q7" * 8 + " AKIAQ7": [("access", 0, 20)],
        "hash " + "0a" * 12 + " " + "0a" * 9: [("hex", 5, 29)],
        "see q8Zr2LxV0pTn5KdW3yHs7BgM1cJf now": [("random", 4, 32)],
        "key xqzvkwjhpfgmbtrcdylnsqkz or XKQJ-ZVWH-PFGM-BTRC-DYLN": [("random", 4, 28), ("random", 32, 56)],
        "id 123E4567-E89B-12D3-A456-426614174000 and some-long-name-of-a-branch-2024": [],
        "see src/main/java/org/apache/x1/y2/z3/A4 and +/+/+/+/+/+/+/+/+/+/+/": [],
        "key q8Zr2LxV0pTn5K/W3yHs7BgM1cJf+d9Kq": [("random", 4, 37)],
        "": [],
        None: [],
    }
    found = scan(spark, docs(spark, list(cases)), vocabulary).orderBy("doc_id").collect()
    assert [[tuple(y) for y in x.spans] for x in found] == list(cases.values())


def test_url_rules_and_words(spark):
    urls = ["http://Www.Example.org/en/1x", "https://a.example.org/fr/?q=/es/", "http://x.com/de/1#a", "http://cheappills.net/a", "http://daily-news.net/a", "no url", None, "http://org"]
    urls += ["http://cheap-pills.net/b", "http://www.daily-news.net/b"] * 30
    pages = spark.createDataFrame([(k, x, "") for k, x in enumerate(urls)], "page_id long, url string, words string")
    found = [(x.host, x.path, x.rule, x.verdict) for x in judge(spark, pages).orderBy("page_id").collect()]
    assert found[:8] == [
        ("www.example.org", "/en/1x", "example.org/en/1", "block"),
        ("a.example.org", "/fr/", "org/", "allow"),
        ("x.com", "/de/1", "com/de/", "block"),
        ("cheappills.net", "/a", None, "block"),
        ("daily-news.net", "/a", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("org", "", None, "allow"),
    ]
    assert judge(spark, pages.limit(0)).count() == 0


def test_url_words_of_a_common_host(spark):
    urls = ["http://cheapcasino.net/cheapcasino/a"] * 40 + [f"http://{x}-{y}.net/b" for x in ("cheap", "daily", "old") for y in ("casino", "news", "maps")] * 2
    urls += [f"http://site{k}.net/news/maps" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {x.host: x.verdict for x in judge(spark, pages).collect()}
    assert found["cheapcasino.net"] == "block" and found["site1.net"] == found["daily-news.net"] == "allow"


def test_rare_url_words_count_in_large_tables(spark):
    plain = spark.range(120_000).selectExpr("id as page_id", "concat('http://green.net/tree/', translate(id, '0123456789', 'bcdfghjklm')) as url")
    rare = spark.createDataFrame([(-1, "http://quince.net/poker/tree"), (-2, "http://quince.net/poker/tree"), (-3, "http://poker.net/")], plain.schema)
    found = judge(spark, plain.union(rare)).where("page_id < 3").orderBy("page_id").collect()
    alone = judge(spark, plain.where("page_id < 3").union(rare)).orderBy("page_id").collect()
    assert [x.log_odds > found[-1].log_odds + 5 for x in found] == [True] * 3 + [False] * 3
    assert [x.verdict for x in alone][:3] == ["block"] * 3


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])
def test_leaks_match_every_window(spark, item_bytes):
    rng = random.Random(2)
    words = lambda n: [rng.choice(["the", "of", "and", "to", "é1", "x", "sun"]) for _ in range(n)]
    items = [" ".join(words(n)) for n in (12, 25, 9, 30)] + ["", None, "The"]
    texts = [" ".join(words(200)).upper(), "a, " + (items[1] or "").replace(" ", " - "), " ".join((items[3] or "").split()[5:17] + words(5)), None, "", "b " * 5000]
    bench = spark.createDataFrame([(k, x) for k, x in enumerate(items)], "item_id long, text string")
    found = find_leaks(spark, docs(spark, texts), bench, item_bytes=item_bytes).orderBy("doc_id").collect()
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    for text, row in zip(texts, found, strict=True):
        said, hit, leaked = split(text), set(), set()
        for k, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[at : at + size]) for at in range(len(item) - size + 1)} if item else ()
            for at in range(len(said) - size + 1) if item else ():
                if tuple(said[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    leaked.add(str(k))
        assert (row.n_words, row.n_hit, {x["item"] for x in row.matches}) == (len(said), len(hit), leaked)


def test_language_of_unseen_and_mixed_texts(spark):
    words = {"en": "the sun is over water and light with night", "de": "die sonne ist über wasser und licht mit nacht"}
    rng = random.Random(4)
    say = lambda lang, n: " ".join(rng.choices(words[lang].split(), k=n))
    labelled = spark.createDataFrame([(say(x, 40), x) for x in words for _ in range(60)] + [(None, "en"), ("", "de"), ("zzz", None)], "text string, lang string")
    texts = [say("en", 30), say("de", 30), say("en", 40) + " " + say("de", 20), "12 — 3", "", None, "sun " * 30_000]
    tagger = learn(labelled)
    found = identify(spark, docs(spark, texts), tagger).orderBy("doc_id").collect()
    assert [x.lang_pred for x in found] == ["en", "de", "en", "und", "und", "und", "en"]
    assert abs(found[2].shares["de"] - 1 / 3) < 0.1 and found[3].score == 0
    assert identify(spark, docs(spark, ["a"]), learn(labelled.limit(0))).first().lang_pred == "und"


def test_transcripts_recover_roles(spark):
    # The turns are made up for the test.
    rng = random.Random(6)
    asked, told = ["Why is it so?", "Can you help?", "What now?"], ["It is as it is.\nAnd so it stays.", "Yes.", "Wait a little.\n\nThen go on."]

    def chat(missing):
        turns = [(role, rng.choice(asked if role == "user" else told)) for _ in range(4) for role in ("user", "assistant")]
        lines = []
        for k, (role, text) in enumerate(turns):
            mark = "" if missing and k == 5 else f"{role.title()}: "
            lines += [(line, role, not n) for n, line in enumerate((mark + text).split("\n"))]
        return turns, lines

    chats = [chat(k % 3 == 0) for k in range(90)]
    labelled = spark.createDataFrame([([x for x in lines],) for _, lines in chats], "lines array<struct<line: string, role: string, opens: boolean>>")
    texts = ["\n".join(x[0] for x in lines) for _, lines in chats[:30]]
    found = parse_transcripts(spark, docs(spark, [*texts, "", None]), learn_speakers(labelled), "doc_id").orderBy("doc_id").collect()
    right = sum([tuple(y) for y in row.turns] == turns for row, (turns, _) in zip(found, chats, strict=False))
    assert right >= 27 and found[-1].turns == [] == found[-2].turns
    assert found[1].chat.startswith("<|user|>\n")

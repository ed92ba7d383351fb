"""Near duplicates, repeated strings and repeated lines against plain versions over small texts."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from wavelens.llm import repeats
from wavelens.llm.lines import remove_repeated_lines
from wavelens.llm.neardup import near_duplicates
from wavelens.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, n_lines string, node string"


def rows(texts):
    """Texts with ids, and further columns whose names the operators use themselves."""
    return [(k, text, "x", None) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 9))) for _ in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(20, 150))] for _ in range(25)]
    near = []
    for _ in range(60):
        one = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            one[rng.randrange(len(one))] = rng.choice(words)
        near.append(one)
    odd = [None, "", " \n ", "one", "One", "one two", "ab " * 400, "long " * 20_000, "é" * 700]
    return [" ".join(x) for x in base + near] + odd


def groups(texts, size, percent):
    sets = []
    for text in texts:
        words = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "").split()
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    changed = True
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return [(k, len(sets[k]), root[k], root[k] == k) for k in range(len(texts))]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, size):
    found = near_duplicates(spark, spark.createDataFrame(rows(texts), SCHEMA), shingle=size).orderBy("doc_id").collect()
    assert [tuple(x) for x in found] == groups(texts, size, 80)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    found = near_duplicates(spark, spark.createDataFrame([(None, "a b", "", ""), (2, "a b", "", ""), (2, "a b", "", "")], SCHEMA)).collect()
    assert sorted((x.doc_id or 0, x.component_id) for x in found) == [(0, 2), (2, 2), (2, 2)]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 600])
def test_repeats_match_every_string(spark, texts, shard_bytes):
    length, texts = 64, [x if len(x or "") < 5000 else x[:3000] for x in texts]
    bodies = [(x or "").encode() for x in texts]
    seen = {}
    for k, body in enumerate(bodies):
        for at in range(len(body) - length + 1):
            seen.setdefault(body[at : at + length], []).append((k, at))
    gone = [set() for _ in bodies]
    for places in seen.values():
        for k, at in places if len(places) > 1 else ():
            gone[k].update(range(at, at + length))
    expected = [(k, len(x), bytes(c for at, c in enumerate(x) if at not in gone[k])) for k, x in enumerate(bodies)]
    found = remove_repeats(spark, spark.createDataFrame(rows(texts), SCHEMA), length, shard_bytes=shard_bytes).orderBy("doc_id").collect()
    assert [(x.doc_id, x.n_bytes, bytes(x.kept)) for x in found] == expected
    assert [sum(y.end - y.start for y in x.removed) for x in found] == list(map(len, gone))


def test_common_phrase_in_many_contexts(spark):
    """A phrase shorter than the strings sought stands in so many texts that its anchor has to be refined."""
    rng = random.Random(5)
    fill = lambda n: "".join(rng.choices("abcdefghij", k=n))
    phrase, copied = fill(60), fill(30)
    texts = [fill(50) + phrase + fill(50) for _ in range(60)] + [f"{copied}{phrase}x"] * 2
    found = remove_repeats(spark, spark.createDataFrame(rows(texts), SCHEMA), 80, shard_bytes=500).orderBy("doc_id").collect()
    assert [sum(y.end - y.start for y in x.removed) for x in found] == [0] * 60 + [91, 91]


def test_runs_of_one_character_in_many_lengths(spark):
    texts = ["=" * (80 + k) for k in range(40)] + ["-" * 80, "-" * 79 + "x"]
    found = remove_repeats(spark, spark.createDataFrame(rows(texts), SCHEMA), 80, shard_bytes=500).orderBy("doc_id").collect()
    assert [len(x.kept) for x in found] == [0] * 40 + [80, 80]


def test_repeats_of_nothing(spark):
    assert remove_repeats(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(1)
    line = lambda: hashlib.md5(rng.randbytes(8)).hexdigest()
    shared = [line() for _ in range(30)]
    own = [[line() for _ in range(5)] for _ in range(4)]
    texts = ["\n".join(own[0] + shared + own[1]), "\n".join(own[2] + shared), "\n".join(own[3]), None, "", "\n"]
    found = remove_repeated_lines(spark, spark.createDataFrame(rows(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [x.text for x in found][0] == texts[0] and [x.text for x in found][2:] == texts[2:]
    assert found[0].node is None and found[1].n_lines == 35 and found[3].n_lines == 0
    left = found[1].text.split("\n")
    assert left[:5] == own[2] and found[1].n_removed == 35 - len(left) >= 20
    assert remove_repeated_lines(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_shared_passage_of_two_lines_goes(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 12))) for _ in range(120)] + ["z\nz\nz\nz\nz"]
    first, expected = {}, []
    for k, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:], strict=False)):
            if first.setdefault(pair, (k, at)) not in ((k, at), (k, at - 1)):
                gone |= {at, at + 1}
        expected.append(("\n".join(x for at, x in enumerate(lines) if at not in gone), len(lines), len(gone)))
    found = remove_repeated_lines(spark, spark.createDataFrame(rows(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [(x.text, x.n_lines, x.n_removed) for x in found] == expected


def test_texts_with_a_common_phrase_share_no_anchor():
    rng = np.random.default_rng(4)
    phrase = rng.integers(97, 123, 120, np.uint8)  # made up, like the letters around it
    texts = [np.concatenate([rng.integers(97, 123, 600, np.uint8), phrase, rng.integers(97, 123, 600, np.uint8)]) for _ in range(20)]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    text, _, _, anchor, _ = repeats.anchors(np.concatenate(texts), offsets, repeats.LENGTH, repeats.LENGTH * repeats.GRAMS[0] // 100)
    of = {}
    for t, a in zip(text.tolist(), anchor.tolist(), strict=True):
        of.setdefault(a, set()).add(t)
    assert max(map(len, of.values())) == 1

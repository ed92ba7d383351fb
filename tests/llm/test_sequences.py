"""Sequence models against searches over every path, on short made-up sequences."""

import itertools
import tracemalloc

import numpy as np
import pytest

from wavelens.llm.languages import TAG_BYTES, Tagger, forward_backward
from wavelens.llm.transcripts import Speakers, observe
from wavelens.llm.urls import UNKNOWN_LETTER, segment


def test_label_chances_match_all_paths():
    rng = np.random.default_rng(1)
    first, labels = np.array([0, 4, 4, 5, 10]), 3
    scores, steps = rng.normal(size=(10, labels)), rng.normal(size=(labels, labels))
    chances, pairs = np.zeros_like(scores), np.zeros_like(steps)
    for begin, end in itertools.pairwise(first):
        paths = list(itertools.product(range(labels), repeat=end - begin))
        weights = np.exp([sum(scores[begin + k, x] for k, x in enumerate(p)) + sum(steps[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        for path, weight in zip(paths, weights / weights.sum(), strict=True):
            for k, x in enumerate(path):
                chances[begin + k, x] += weight
            for step in itertools.pairwise(path):
                pairs[step] += weight
    found = np.zeros_like(steps)
    np.testing.assert_allclose(forward_backward(scores, steps, first, found), chances, atol=1e-12)
    np.testing.assert_allclose(found, pairs, atol=1e-12)
    np.testing.assert_allclose(forward_backward(scores, steps, first), chances, atol=1e-12)


def test_languages_last_for_several_words():
    words = {"a": ["uno", "dos", "tres", "cuatro"], "b": ["eins", "zwei", "drei", "vier"]}
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(words[label], 60)) for label in "ab" * 40]
    tagger = Tagger(["a", "b"]).fit(texts, list("ab" * 40))
    assert min(tagger.steps.diagonal()) > max(tagger.steps[0, 1], tagger.steps[1, 0])


@pytest.mark.parametrize("seed", range(4))
def test_speakers_follow_the_likeliest_path(seed):
    rng = np.random.default_rng(seed)
    model = Speakers()
    for counts in (model.start, model.steps, *model.seen):
        counts += rng.exponential(5, counts.shape)
    lines = ["User: how is this?", "and that", "", "**Assistant** fine.", "so it goes"][: seed + 2]
    seen = observe(lines)

    def score(path):
        value = np.log(model.start[path[0]] / model.start.sum())
        value += sum(np.log(model.steps[a, b] / model.steps[a].sum()) for a, b in itertools.pairwise(path))
        return value + sum(np.log(x[s, seen[k, f]] / x[s].sum()) for k, s in enumerate(path) for f, x in enumerate(model.seen))

    paths = itertools.product(range(0, 6, 2), *[range(6)] * (len(lines) - 1))
    assert tuple(model.states(lines).tolist()) == max(paths, key=score)


def test_host_names_split_at_least_cost():
    rng = np.random.default_rng(3)
    for _ in range(40):
        name = "".join(rng.choice(list("abc"), 8))
        costs = {"".join(rng.choice(list("abc"), int(rng.integers(1, 5)))): float(rng.uniform(1, 12)) for _ in range(9)}
        ways = {}
        for cuts in itertools.product([0, 1], repeat=7):
            ends = [0, *(k + 1 for k, cut in enumerate(cuts) if cut), 8]
            parts = [name[a:b] for a, b in itertools.pairwise(ends)]
            # A part is a known word or one letter of none.
            for known in itertools.product([True, False], repeat=len(parts)):
                if all(p in costs if k else len(p) == 1 for p, k in zip(parts, known, strict=True)):
                    words = []
                    for p, k, before in zip(parts, known, [True, *known], strict=False):
                        if k or before:
                            words.append(p)
                        else:
                            words[-1] += p
                    ways[sum(costs[p] if k else UNKNOWN_LETTER for p, k in zip(parts, known, strict=True))] = words
        assert segment(name, costs) == ways[min(ways)]


def test_a_task_tags_its_texts_in_little_memory():
    # Random words, made up for the test: hardly any is repeated.
    letters = np.random.default_rng(1).integers(97, 123, TAG_BYTES).astype(np.uint8)
    letters[5::6] = 32
    tracemalloc.start()
    Tagger(list("abcd")).chances(letters, np.arange(0, TAG_BYTES + 1, TAG_BYTES // 1024))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 << 20

"""Language of texts, word by word: a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import eight_bytes, mix, runs_of, text_blocks, word_hashes

#: Texts of each language to learn from, and characters of each, from a place that its hash picks.
SAMPLE_TEXTS, SAMPLE_LETTERS = 400, 2000
#: Weights that features are hashed to.
WEIGHTS = 1 << 18
#: Bytes of text that a task tags at once; that takes up to 150 times as much memory.
TAG_BYTES = 2 << 20
UNKNOWN = "und"


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with A-Z in lower case, and where their words of letters start and end."""
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    return lower, *runs_of((lower >= 128) | ((lower >= 97) & (lower <= 122)), offsets)


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of each word's features, end to end, and where each word's begin.

    They are the word itself, its first and last one to four bytes, and all
    runs of two and three bytes in it.
    """
    sizes = ends - starts
    eight = eight_bytes(data)
    masks = np.array([(1 << 8 * k) - 1 for k in range(5)], np.uint64)
    fixed = [word_hashes(data, starts, ends)]
    for k in range(1, 5):
        short = np.minimum(sizes, k)
        fixed += [(eight[starts] & masks[short]) * np.uint64(16) + np.uint64(k), (eight[ends - short] & masks[short]) * np.uint64(16) + np.uint64(k + 4)]
    of = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of]
    left = ends[of] - at
    grams = [(eight[at[left >= k]] & masks[k]) * np.uint64(16) + np.uint64(k + 8) for k in (2, 3)]
    words = np.concatenate([*[np.arange(len(starts))] * len(fixed), *(of[left >= k] for k in (2, 3))])
    order = np.argsort(words, kind="stable")
    numbers = (mix(np.concatenate([*fixed, *grams])) % np.uint64(WEIGHTS)).astype(np.int64)[order]
    return numbers, np.searchsorted(words[order], np.arange(len(starts)))


def forward_backward(scores: np.ndarray, steps: np.ndarray, first: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Each word's chances of the labels, given all words of its text.

    ``scores`` has a row per word and a column per label, ``steps`` the scores of
    one label after another, and ``first`` each text's first word and the end.
    All texts take a step at a time, the longest ones on alone.  ``pairs``, if given,
    has added how often each label is expected after each other.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    sizes, begin = sizes[order], first[:-1][order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    each = np.exp(scores - scores.max(1, keepdims=True))
    move = np.exp(steps - steps.max())
    ahead = np.empty_like(each)
    now = np.ones((len(sizes), scores.shape[1]))
    for k, n in enumerate(active):
        at = begin[:n] + k
        now = (now[:n] @ move if k else now[:n]) * each[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    back = np.ones((len(sizes), scores.shape[1]))
    for k in range(len(active) - 1, -1, -1):
        at = begin[: active[k]] + k
        known = back[: active[k]]
        if pairs is not None and k:
            # Up to the word before, one step, and from this word on: all that a pair's joint chance depends on.
            before, after = ahead[at - 1], known * each[at]
            pairs += move * ((before / ((before @ move) * after).sum(1, keepdims=True)).T @ after)
        ahead[at] *= known
        known = (known * each[at]) @ move.T
        back[: active[k]] = known / known.sum(1, keepdims=True)
    return ahead / ahead.sum(1, keepdims=True)


class Tagger:
    """Weights of features and of steps from label to label; labels are languages."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        self.weights = np.zeros((WEIGHTS, len(languages)), np.float32)
        self.steps = np.zeros((len(languages), len(languages)))

    def scores(self, numbers: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[numbers], begin).astype(np.float64) if len(begin) else np.zeros((0, len(self.languages)))

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of the languages for each word, and each text's first word."""
        lower, starts, ends = letters_of(data, offsets)
        # Equal words score alike; each distinct one is scored once.
        _, one, which = np.unique(word_hashes(lower, starts, ends), return_index=True, return_inverse=True)
        first = np.searchsorted(starts, offsets)
        return forward_backward(self.scores(*features(lower, starts[one], ends[one]))[which], self.steps, first), first

    def fit(self, texts: list[str], labels: list[str], rounds: int = 6, length: int = 48, seed: int = 7) -> Tagger:
        """Learn from texts of one language each, cut up and mixed, so that the language changes now and then."""
        if not texts:
            return self
        rng = np.random.default_rng(seed)
        encoded = [x.encode() for x in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64)
        lower, starts, ends = letters_of(data, offsets)
        numbers, begin = features(lower, starts, ends)
        counts = np.diff(np.append(begin, len(numbers)))
        label = np.array([self.languages.index(x) for x in labels])[np.searchsorted(offsets, starts, "right") - 1]
        seen, seen_steps = np.full(self.weights.shape, 1e-6, np.float32), np.full(self.steps.shape, 1e-6)
        for _ in range(rounds):
            # Snippets of 12 words in random order make sequences of ``length`` words.
            snippets = rng.permutation(np.arange(0, len(starts) - 11, 12))
            words = (snippets[:, None] + np.arange(12)).ravel()
            for batch in np.array_split(words, max(1, len(words) // (128 * length))):
                size = counts[batch]
                flat = np.arange(size.sum()) + np.repeat(begin[batch] - np.cumsum(size) + size, size)
                first = np.append(np.arange(0, len(batch), length), len(batch))
                pairs = np.zeros_like(self.steps)
                chances = forward_backward(self.scores(numbers[flat], np.cumsum(size) - size), self.steps, first, pairs)
                truth = np.eye(len(self.languages))[label[batch]]
                error = np.repeat(truth - chances, size, axis=0)
                slope = np.stack([np.bincount(numbers[flat], error[:, k], WEIGHTS) for k in range(len(self.languages))], 1)
                seen += slope**2
                self.weights += 0.3 * slope / np.sqrt(seen)
                inner = np.setdiff1d(np.arange(1, len(batch)), first)
                # Steps follow the pairs of labels seen, against those expected.
                slope = truth[inner - 1].T @ truth[inner] - pairs
                seen_steps += slope**2
                self.steps += 0.1 * slope / np.sqrt(seen_steps)
        return self


def learn(labelled: DataFrame, texts: int = SAMPLE_TEXTS, letters: int = SAMPLE_LETTERS) -> Tagger:
    """Fit a tagger to ``text`` and ``lang`` of a sample: about ``texts`` texts a language, ``letters`` characters of each.

    The sample is chosen by hash over all rows; null or empty rows teach nothing.
    """
    labelled = labelled.where("lang is not null and text <> ''")
    counts = {x["lang"]: x["count"] for x in labelled.groupBy("lang").count().collect()}
    every = F.lit(1)
    for lang, count in counts.items():
        every = F.when(F.col("lang") == lang, max(1, count // texts)).otherwise(every)
    picked = labelled.where(F.pmod(F.xxhash64("text"), every) == 0)
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - letters, F.lit(0)) + 1) + 1
    rows = picked.select("lang", F.substring("text", place.cast("int"), F.lit(letters)).alias("text")).limit(4 * texts * max(1, len(counts))).collect()
    return Tagger(sorted(counts)).fit([x["text"] for x in rows], [x["lang"] for x in rows])


def identify(spark: SparkSession, docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``shares``: the main language, its share of the words, and that of every language.

    Shares are mean chances of all words of the text, so mixed texts show all
    their languages.  A text that is null or has no letter is ``und``, with score
    0 and no shares; so is any if the tagger knows no language.  Columns of these
    names are replaced.
    """
    sent = spark.sparkContext.broadcast((tagger.languages, tagger.weights, tagger.steps))
    found = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "shares": F.lit(None).cast("map<string, double>")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tagger([])
        model.languages, model.weights, model.steps = sent.value
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text, TAG_BYTES):
                names, scores, shares = [], [], []
                if model.languages:
                    chances, first = model.chances(data, offsets)
                    total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(chances, 0)])
                    share = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                else:
                    share = np.zeros((rows.num_rows, 0))
                for k, one in enumerate(share):
                    known = one.sum() > 0 and any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode()))
                    best = int(one.argmax()) if known else -1
                    names.append(model.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, float(one[best])) if known else 0.0)
                    shares.append(list(zip(model.languages, one.tolist(), strict=True)) if known else None)
                columns = dict(zip(rows.schema.names, rows.columns, strict=True))
                columns |= {"lang_pred": pa.array(names), "score": pa.array(scores), "shares": pa.array(shares, pa.map_(pa.string(), pa.float64()))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return found.mapInArrow(run, found.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tagger = learn(docs.where(~held_out()).select("text", "lang"))
    found = identify(spark, docs.select("doc_id", "text"), tagger)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")

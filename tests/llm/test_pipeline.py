"""Which documents the stages of the corpus pipeline keep."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import one_of_each_group, without_repeated_lines

SCHEMA = "doc_id long, text string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_exact_copies_of_several_lines_go_whole(spark):
    rng = random.Random(9)
    texts = ["\n".join(prose(rng, 6) for _ in range(n)) for n in range(2, 32)]
    docs = spark.createDataFrame([(k, x, len(x)) for k, x in enumerate(texts * 2)], SCHEMA)
    found = without_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(x.doc_id, x.text) for x in found] == list(enumerate(texts))


def test_one_row_stays_of_equal_ids_and_texts(spark):
    rng = random.Random(10)
    a, b, c = (prose(rng, 40) for _ in range(3))
    docs = [(1, a), (2, b), (2, b), (3, a), (3, c), (None, None), (None, None)]
    found = one_of_each_group(spark, spark.createDataFrame([(k, x, 0) for k, x in docs], SCHEMA), "").collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in found) == [(0, ""), (1, a), (2, b), (3, c)]


LANGUAGES = {"en": "the of and water house with from that", "de": "der und nicht wasser haus mit von dass"}


def written(rng, lang, n):
    """Made-up prose: common words of a language among invented ones."""
    return " ".join(rng.choice(LANGUAGES[lang].split()) if rng.random() < 0.5 else "".join(rng.choices("aeiounrst", k=6)) for _ in range(n))


@pytest.mark.parametrize("labelled", [True, False])
def test_the_whole_pipeline(spark, scratch, labelled):
    rng = random.Random(3)
    texts = [written(rng, lang, 80) for lang in ("en", "de") for _ in range(30)]
    item, passage = written(rng, "en", 30), "\n".join(written(rng, "en", 9) for _ in range(5))
    words = texts[4].split()
    extra = {
        100: texts[0], 101: " ".join([*words[:40], "changed", *words[41:]]),  # an exact and a near copy
        102: f"{written(rng, 'en', 40)} {item} {written(rng, 'en', 40)}",
        103: f"{written(rng, 'en', 40)}\n{passage}\n{written(rng, 'en', 40)}", 104: f"{written(rng, 'en', 50)}\n{passage}\n{written(rng, 'en', 50)}",
        105: None, 106: "", 107: "12345 67890",
    }
    rows = [(k, x, "en" if k < 30 else "de") for k, x in enumerate(texts)] + [(k, x, "en") for k, x in extra.items()]
    rows = [(k, x, lang if labelled else None, 0.5, f"name {k}", "s", k) for k, x, lang in rows]
    schema = "doc_id long, text string, lang string, score double, name string, n_hit string, others long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {x.doc_id: x for x in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(60), 103, 104}
    assert found[7].text == texts[7] and passage in found[103].text and passage.split("\n")[2] not in found[104].text
    assert all(len(x.tokens) == 4 * x.n_tokens for x in found.values())


def test_stages_keep_other_columns(spark, scratch):
    rng = random.Random(5)
    schema = "doc_id long, text string, lang string, score double, name string, n_words string, matches int, n_lines string, n_removed int, others int"
    docs = spark.createDataFrame([(k, written(rng, "en", 60), "en", 0.5, "n", "w", 3, "l", 4, 5) for k in range(9)], schema)
    spark.createDataFrame([("i1", "some words")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns and sorted(found.collect()) == sorted(docs.collect())


def test_an_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

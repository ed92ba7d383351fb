"""URL filter: host and path rules first, then a classifier of the words in the url."""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.session import run_folder


class Rule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Words that mark a url as an example of what to block; the classifier learns what else such urls contain.
SEEDS = tuple(
    "adult ads bet bets betting casino cialis escort gambling hentai jackpot loans lottery malware nude payday "
    "phishing pills poker porn slots spam torrent viagra warez xxx".split()
)
#: Letters of a host's label at most, and so of a word in it.
LABEL_LETTERS = 63
#: What a letter outside any known word costs, as a natural logarithm.
UNKNOWN_LETTER = 12.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(whole, pattern, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(whole, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as verdict and rule text; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def segment(name: str, costs: dict[str, float]) -> list[str]:
    """The cheapest split of a name into known words, by Viterbi; letters of no known word stay together."""
    longest = max(map(len, costs), default=0)
    best = [(0.0, 0, True)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + UNKNOWN_LETTER, end - 1, False)]
        options += [
            (best[start][0] + costs[name[start:end]], start, True)
            for start in range(max(0, end - longest), end)
            if name[start:end] in costs
        ]
        best.append(min(options))
    words, end, unknown = [], len(name), 0
    while end:
        _, start, known = best[end]
        if known or not unknown:
            words.append(name[start:end])
        else:
            words[-1] = name[start:end] + words[-1]
        unknown, end = not known, start
    return words[::-1]


def letters(text: Column) -> Column:
    """The runs of letters a-z in a text."""
    return F.filter(F.split(text, "[^a-z]+"), lambda x: x != "")


def host_name(host: Column) -> Column:
    """A host without its last label."""
    return F.regexp_extract(host, r"(?s)^(.*)\.", 1)


def path_words(path: Column) -> Column:
    return letters(F.lower(path))


def word_counts(urls: DataFrame, seeds: DataFrame) -> DataFrame:
    """On how many hosts each word stands between signs: in a path, or beside another word of the host's label.

    A label of one word, or that word in the host's own paths, does not count: it may be several words written as one.
    Each seed counts once more, so that all are known.
    """
    parts = F.transform(F.split(host_name(F.col("host")), r"\."), letters)
    beside = F.flatten(F.filter(parts, lambda x: F.size(x) > 1))
    words = F.concat(beside, F.array_except(path_words(F.col("path")), F.flatten(parts)))
    every = urls.select("host", F.explode(words).alias("word")).distinct()
    return every.select("word").union(seeds).groupBy("word").agg(F.count("*").alias("n"))


def host_words(urls: DataFrame, costs: DataFrame) -> DataFrame:
    """Each host's name split into words by Viterbi, given the ``cost`` of every ``word``."""

    @F.pandas_udf("array<string>")
    def split(labels: pd.Series, words: pd.Series, costs: pd.Series) -> pd.Series:
        found = []
        for names, known, cost in zip(labels, words, costs, strict=True):
            known = {} if known is None else dict(zip(known, cost, strict=True))
            found.append([word for name in names for word in segment(name, known)])
        return pd.Series(found, dtype=object)

    hosts = urls.select("host").distinct().select("host", letters(host_name(F.col("host"))).alias("labels"))
    starts = hosts.select("host", F.explode("labels").alias("label")).select("host", "label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LABEL_LETTERS), F.length("label") - F.col("start") + 1))
    pieces = starts.select("host", F.explode(F.transform(sizes, lambda n: F.substring("label", F.col("start"), n))).alias("word"))
    known = pieces.join(costs, "word").groupBy("host").agg(F.collect_set(F.struct("word", "cost")).alias("known"))
    return hosts.join(known, "host", "left").select("host", split("labels", "known.word", "known.cost").alias("words"))


def judge(
    spark: SparkSession,
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    seeds: tuple[str, ...] = SEEDS,
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Allow or block every url: by the longest rule that fits, else by its words.

    Hosts are first split into words, so that ``cheappills`` counts as ``cheap``
    and ``pills``.  A multinomial naive Bayes classifier learns from all urls,
    those with a seed word in host or path being its examples of what to block,
    and judges the urls that no rule decides by all their words.  Returns the id,
    ``host``, ``path``, ``rule``, ``verdict`` and ``log_odds`` of being blocked.
    A url that is null or has no ``://`` has empty parts and no words, and is
    allowed.  One row per input row.
    """

    def saved(rows: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    host, path = url_parts(F.col(url))
    parts = saved(pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), host.alias("host"), path.alias("path")), "urls")
    counts = saved(word_counts(parts, spark.createDataFrame([(x,) for x in seeds], "word string")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    split = host_words(parts, counts.select("word", (F.log(F.lit(float(total))) - F.log("n")).alias("cost")))
    words = F.concat("words", F.transform(path_words(F.col("path")), lambda x: F.concat(F.lit("/"), x)))
    urls = saved(parts.join(split, "host").select("row", "id", "host", "path", words.alias("words")), "url-words")

    bad = F.arrays_overlap(F.transform("words", lambda x: F.ltrim(x, F.lit("/"))), F.array(*map(F.lit, seeds)))
    seen = saved(urls.select(bad.alias("bad"), F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    ), "word-classes")
    n = urls.select(F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good")).first()
    mass = seen.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words")).first()
    bad_words, good_words, kinds = (mass[x] or 0 for x in ("bad", "good", "words"))
    prior = math.log((n["bad"] + 1) / (n["good"] + 1))
    odds = F.log((F.col("bad") + 1) / (bad_words + kinds + 1)) - F.log((F.col("good") + 1) / (good_words + kinds + 1))
    weights = urls.select("row", F.explode("words").alias("word")).join(seen.select("word", odds.alias("odds")), "word")
    # Added up in order, so that the sum is the same in every run.
    weights = weights.groupBy("row").agg(F.aggregate(F.array_sort(F.collect_list("odds")), F.lit(0.0), lambda a, b: a + b).alias("odds"))

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    log_odds = F.lit(prior) + F.coalesce("odds", F.lit(0.0))
    scored = urls.join(weights, "row", "left").select("id", "host", "path", rule.alias("fits"), log_odds.alias("log_odds"))
    learned = F.when((F.col("log_odds") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", learned).alias("verdict"),
        "log_odds",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page."""
    return judge(spark, spark.read.parquet(f"{folder}/pages.parquet"))

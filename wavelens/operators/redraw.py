"""Standard errors of shares from redrawn samples, without a variance formula."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Redrawn samples.  With 400, a standard error is within 7 % of its limit in 95 of 100 cases.
REDRAWS = 400


def draw_counts(keys: np.ndarray, redraws: int) -> np.ndarray:
    """How often each respondent is drawn into each sample: a row a key, the same at every call.

    Drawing n of n respondents with replacement takes each a Poisson number of times,
    of mean 1, as n grows.  Only their total varies then, and a share doesn't depend on it.
    """
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    count_of = np.searchsorted(below, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    words = keys.astype(np.uint64)[:, None] + np.arange(1, redraws // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    words ^= words >> np.uint64(31)
    return count_of[words.view(np.uint16)[:, :redraws]]


def redrawn_shares(rows: DataFrame, groups: str, measures: Sequence[str], key: Sequence[str], weight: str = "weight", redraws: int = REDRAWS) -> DataFrame:
    """The standard deviation ``se_replicate`` of each group's weighted shares over redrawn samples.

    ``groups`` is an array column of the groups (text) that a respondent belongs to, and each
    measure a column that is true, false or, where the respondent has no part in it,
    null.  Returns ``group``, ``measure`` and ``se_replicate``, null if no sample has any weight.
    A respondent, told by ``key``, is drawn alike for all groups, measures and runs.

    A task adds up its respondents first, so the shuffle carries a few sums
    a task, group and sample, whatever the number of respondents.
    """
    names = list(measures)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            drawn = draw_counts(batch.column("key").to_numpy(), redraws) * batch.column("weight").to_numpy()[:, None]
            # Two rows a measure: who counts at all, and who counts as true.
            answers = [batch.column(x).fill_null(0).to_numpy(zero_copy_only=False) for x in names]
            parts = np.stack([y for x in answers for y in (x > 0, x > 1)]).astype(np.float64)
            lists = batch.column("groups")
            parent = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            encoded = lists.flatten().dictionary_encode()
            order = np.argsort(encoded.indices.to_numpy(), kind="stable")
            bounds = np.searchsorted(encoded.indices.to_numpy()[order], np.arange(len(encoded.dictionary) + 1))
            for name, a, b in zip(encoded.dictionary.to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = parent[order[a:b]]
                totals[name] = totals.get(name, 0) + parts[:, own] @ drawn[own]
        for name, sums in totals.items():
            for k, measure in enumerate(names):
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array([name] * redraws), "measure": pa.array([measure] * redraws), "sample": pa.array(np.arange(redraws, dtype=np.int32)),
                    "whole": pa.array(sums[2 * k]), "part": pa.array(sums[2 * k + 1]),
                })

    coded = [F.when(F.col(x), 2).when(~F.col(x), 1).cast("int").alias(x) for x in names]
    given = rows.where((F.size(groups) > 0) & (F.col(weight) > 0)).select(
        F.xxhash64(*key).alias("key"), F.col(weight).cast("double").alias("weight"), F.col(groups).alias("groups"), *coded
    )
    sums = given.mapInArrow(add_up, "group string, measure string, sample int, whole double, part double")
    whole = sums.groupBy("group", "measure", "sample").agg(F.sum("whole").alias("whole"), F.sum("part").alias("part"))
    # A share is 1 in all samples or none; without rounding its parts, sums in another order could differ.
    share = F.when(F.col("whole") > 0, F.round(F.col("part") / F.col("whole"), 14))
    return whole.groupBy("group", "measure").agg(F.stddev_pop(share).alias("se_replicate"))

"""The alarm for stalled deliveries, on made-up files delivered in several parts and orders."""

import datetime as dt
import itertools

from wavelens.sources.tables import ANSWERS_SCHEMA, Archive
from wavelens.streaming.stalls import run_stalls, stalls


def day(n, seconds=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n, seconds=seconds)


HEADER = [("a", "X"), ("a", "Y"), ("b", "X"), ("c", "X"), ("c", "Y")]
CELLS = [
    ("a", 1, "X", 1.0, day(0)), ("a", 1, "X", 1.0, day(0)), ("a", 1, "Y", None, day(0)),  # complete, then quiet: no stall
    ("a", 2, "X", 1.0, day(10)), ("a", 2, "x", 1.0, day(10)),                           # incomplete; its header has no x
    ("a", 2, "X", 2.0, day(20)),                                                         # goes on, still incomplete
    ("a", 2, "Y", 2.0, day(27)),                                                         # exactly 7 days are not too many
    ("b", 1, "X", 1.0, day(1)), ("b", 2, "Z", 1.0, day(2)),                             # never resumed
    ("c", 1, "X", 1.0, day(21)),                                                         # quiet for too short a time yet
    ("d", 1, "X", 1.0, day(0)), ("d", 1, "X", 1.0, day(28)),                            # a file without a header
]


def archive_of(spark, folder, header):
    rows = [(path, k, name, "byte", None) for k, (path, name) in enumerate(header)]
    spark.createDataFrame(rows, "path string, position int, name string, storage string, label string").write.parquet(f"{folder}/file_columns.parquet")
    return Archive(spark, folder)


def plain_stalls(cells):
    found = set()
    latest = max(c[4] for c in cells)
    for path in {c[0] for c in cells}:
        own = [c for c in cells if c[0] == path]
        names = {n for p, n in HEADER if p == path}
        times = sorted({c[4] for c in own})
        for at, after in itertools.zip_longest(times, times[1:]):
            by_then = [c for c in own if c[4] <= at]
            have = {(c[1], c[2]) for c in by_then if c[2] in names}
            lacking = len({c[1] for c in by_then}) * len(names) - len(have)
            if names and lacking and (after or latest) - at > dt.timedelta(days=7):
                found.add((path, at, after, len(have), lacking))
    return found


def test_stalls_in_any_order_and_after_stops(spark, scratch):
    archive = archive_of(spark, scratch, HEADER)
    expected = plain_stalls(CELLS)
    assert {(p, s) for p, s, *_ in expected} == {("a", day(10)), ("b", day(2))}
    for k, order in enumerate([CELLS, CELLS[::-1]]):
        source, out = f"{scratch}/in{k}", f"{scratch}/out{k}"
        for part in range(3):  # each call goes on where the last one stopped
            rows = order[part * 4 : part * 4 + 4]
            spark.createDataFrame(rows, ANSWERS_SCHEMA).coalesce(1).write.parquet(f"{source}/answers{part}.parquet")
            run_stalls(spark, archive, source, out, pattern="answers*.parquet")
            so_far = order[: part * 4 + 4]
            assert set(map(tuple, stalls(spark, archive, out).collect())) == plain_stalls(so_far)
        alarms = [(r.path, r.stalled_at) for r in spark.read.parquet(f"{out}/alarms").collect()]
        assert len(alarms) == len(set(alarms)) and {(p, s) for p, s, *_ in expected} <= set(alarms)


def test_alarm_before_the_file_goes_on(spark, scratch):
    archive, source, out = archive_of(spark, scratch, [("a", "X"), ("a", "Y")]), f"{scratch}/in", f"{scratch}/out"
    for part, row in enumerate([("a", 1, "X", 1.0, day(0)), ("b", 1, "X", 1.0, day(7, 1)), ("a", 1, "Y", 1.0, day(9))]):
        spark.createDataFrame([row], ANSWERS_SCHEMA).coalesce(1).write.parquet(f"{source}/answers{part}.parquet")
        run_stalls(spark, archive, source, out)
    alarms = spark.read.parquet(f"{out}/alarms").collect()
    assert [(r.batch, r.stalled_at, r.resumed_at, r.n_missing) for r in alarms] == [(1, day(0), None, 1)]
    assert [r.resumed_at for r in stalls(spark, archive, out).collect()] == [day(9)]


def test_a_delivery_takes_one_row_a_respondent_and_files_may_be_wide(spark, scratch):
    header = [("a", f"V{k}") for k in range(130)]
    archive, source, out = archive_of(spark, scratch, header), f"{scratch}/in", f"{scratch}/out"
    first = [("a", case, name, 1.0, day(0)) for case in (1, 2) for _, name in header[:60]]
    second = [("a", 1, name, 1.0, day(9)) for _, name in header[50:129]] + [("b", 1, "X", 1.0, day(30))]
    for part, rows in enumerate([first, second]):
        spark.createDataFrame(rows, ANSWERS_SCHEMA).coalesce(1).write.parquet(f"{source}/answers{part}.parquet")
        run_stalls(spark, archive, source, out)
    assert [tuple(r)[1:] for r in stalls(spark, archive, out).orderBy("stalled_at").collect()] == [(day(0), day(9), 120, 140), (day(9), None, 189, 71)]
    assert spark.read.parquet(f"{out}/arrivals").where("batch = 0").count() == 2

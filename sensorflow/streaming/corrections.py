"""Every result that gap sessions give over time: first ones, corrections and what they replace.

A stream of readings only adds *parts* to a log: in a key's half-gap bucket, what
arrived at one time, with the first and last event time and the sums
(:func:`session_parts`, which :func:`joined_parts` makes few).
:func:`session_results` replays the arrivals and says what was known at each
instant.  Its rows depend on the log alone, so the cut into micro-batches, a
stop or a batch that runs again change nothing.

Where a key sends all the time, its sessions stay open and hardly anything is
emitted.  There, parts are merged before the replay, so a key that holds a third of
all readings costs a row per bucket:

* A bucket is *closed over* if a reading of the next one arrives before the
  earliest end that a session could have in it.  No session ever ends there.
* No session with readings of a bucket can be emitted before the next bucket
  that is not closed over has had time to end.  What arrives until then can
  count as one arrival, unless a session may end two buckets earlier: then the
  exact times tell if the two are less than a gap apart.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.time import MICROS, micros

#: Results that go back to Spark at once.
RESULTS_PER_BATCH = 10_000

_LONGS = ("bucket", "arrival", "first", "last", "n")


def parts_schema(key: T.StructField) -> T.StructType:
    return T.StructType([key, *(T.StructField(c, T.LongType()) for c in _LONGS), T.StructField("total", T.DoubleType())])


def session_parts(readings: DataFrame, key: str, value: str, gap_s: float, lateness_s: float) -> DataFrame:
    """Readings that arrive at most ``gap_s + lateness_s`` after their ``event_time``, each a part of its own."""
    event, arrival = micros("event_time"), micros("received_at")
    late = int((gap_s + lateness_s) * MICROS)
    return readings.where(event.isNotNull() & (arrival <= event + F.lit(late))).select(
        key, F.floor(event / F.lit(_half(gap_s))).alias("bucket"), arrival.alias("arrival"), event.alias("first"), event.alias("last"),
        F.when(F.col(value).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n"), F.coalesce(value, F.lit(0.0)).alias("total"))


def joined_parts(parts: DataFrame, key: str, gap_s: float) -> DataFrame:
    """Fewer parts with the same results, whatever other parts there are.

    No session with readings of a bucket ends until a gap after the bucket's start.
    What arrives by then only tells since when the bucket has had a reading close
    enough to an earlier session, so a part joins one that starts no later and arrived no later.
    """
    # Keys often begin alike; numbers as a first sort column spare comparing them.
    by_time = Window.partitionBy("_hash", key, "bucket").orderBy("first", "arrival").rowsBetween(Window.unboundedPreceding, 0)
    in_time = F.col("arrival") <= (F.col("bucket") + 2) * F.lit(_half(gap_s))
    since = F.when(in_time, F.min(F.when(in_time, F.col("arrival"))).over(by_time)).otherwise(F.col("arrival"))
    hashed = parts.withColumn("_hash", F.xxhash64(key, "bucket")).withColumn("_since", since)
    return hashed.groupBy("_hash", key, "bucket", F.col("_since").alias("arrival")).agg(*_summed()).select(key, *_LONGS, "total")


def _summed() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("total").alias("total")]


def _half(gap_s: float) -> int:
    return int(gap_s * MICROS) // 2


def _merged(parts: DataFrame, key: str, half: int) -> DataFrame:
    """Fewer parts with the same results, and ``stretch``, which tells apart buckets that no session joins."""
    # Last bucket first: a frame that runs to the end of a key is read to its end for every row.
    backwards = Window.partitionBy(key).orderBy(F.desc("bucket"))
    from_here_on = backwards.rowsBetween(Window.unboundedPreceding, 0)
    buckets = parts.groupBy(key, "bucket").agg(F.min("arrival").alias("earliest"))
    at = lambda column, step: F.lag(column, step).over(backwards) if step > 0 else F.lead(column, -step).over(backwards)
    buckets = buckets.withColumn("open", ~F.coalesce(
        (at("bucket", 1) == F.col("bucket") + 1) & (at("earliest", 1) <= (F.col("bucket") + 2) * F.lit(half)), F.lit(False)))
    ends_before = lambda step: F.coalesce((at("bucket", -step) == F.col("bucket") - 2) & at("open", -step), F.lit(False))
    buckets = buckets.select(
        F.col(key).alias("_key"), F.col("bucket").alias("_bucket"), "earliest",
        F.sum(F.when(at("bucket", 1) - F.col("bucket") > 2, 1).otherwise(0)).over(from_here_on).alias("stretch"),
        (F.min(F.when(F.col("open"), F.col("bucket"))).over(from_here_on) * F.lit(half)
         + F.lit(2 * half)).alias("settled"), (ends_before(1) | ends_before(2)).alias("exact"))
    together = ~F.col("exact") & (F.col("arrival") <= F.col("settled"))
    return (parts.join(buckets, parts[key].eqNullSafe(F.col("_key")) & (F.col("bucket") == F.col("_bucket")))
            .groupBy(key, "stretch", "bucket", F.when(together, F.col("earliest")).otherwise(F.col("arrival")).alias("arrival"))
            .agg(*_summed()))


class _Session:
    """Readings known so far that share a session, and its results that nothing has replaced."""

    __slots__ = ("first", "last", "n", "total", "results")

    def __init__(self, first: int, last: int, n: int, total: float) -> None:
        self.first, self.last, self.n, self.total, self.results = first, last, n, total, []

    def take(self, other: _Session) -> None:
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.n, self.total = self.n + other.n, self.total + other.total
        self.results += other.results


def _ends_once(parts: list[tuple[int, int, int, int, float]], gap: int) -> bool:
    """Whether parts, in order of their first times, make one session that nothing reaches after an end of it."""
    return max(part[0] for part in parts) <= parts[-1][2] + gap and all(
        later[1] - part[2] < gap and later[0] <= part[2] + gap for part, later in pairwise(parts))


def replay(parts: list[tuple[int, int, int, int, float]], gap: int) -> list[list]:
    """What is emitted as ``(arrival, first, last, n, total)`` come in.

    Rows of emission time, session start and end, n, total, the starts of the
    results that it replaces, and the time at which it is replaced itself, or None.
    """
    parts, out, start = sorted(parts, key=itemgetter(1)), [], 0
    last = parts[0][2]
    for i, part in enumerate(parts):
        # Parts on both sides of a gap that nothing ever fills have no bearing on each other.
        if part[1] - last >= gap:
            out += _replay_joined(parts[start:i], gap)
            start = i
        last = max(last, part[2])
    return out + _replay_joined(parts[start:], gap)


def _replay_joined(parts: list[tuple[int, int, int, int, float]], gap: int) -> list[list]:
    """:func:`replay` of parts, in order of their first times, that share a session in the end."""
    if _ends_once(parts, gap):
        end = max(part[2] for part in parts) + gap
        return [[end, parts[0][1], end, sum(part[3] for part in parts), sum(part[4] for part in parts), [], None]]
    parts, sessions, ends, out, i = sorted(parts), [], [], [], 0
    while i < len(parts) or ends:
        now = min([part[0] for part in parts[i:i + 1]] + [end for end, _ in ends[:1]])
        changed = {}
        while i < len(parts) and parts[i][0] == now:
            new = _Session(*parts[i][1:])
            # Sessions lie a gap apart or more, so those that the new part joins are neighbours.
            at = bisect_left(sessions, new.first - gap + 1, key=lambda s: s.last)
            end = at
            while end < len(sessions) and sessions[end].first - new.last < gap:
                new.take(sessions[end])
                changed.pop(id(sessions[end]), None)
                end += 1
            sessions[at:end] = [new]
            changed[id(new)] = new
            i += 1
        for session in changed.values():
            if session.last + gap > now:
                heapq.heappush(ends, (session.last + gap, session.first))
        due = {s.first: s for s in changed.values() if s.last + gap <= now}
        while ends and ends[0][0] == now:
            end, _ = heapq.heappop(ends)
            at = bisect_left(sessions, end - gap, key=lambda s: s.last)
            if at < len(sessions) and sessions[at].last == end - gap:
                due[sessions[at].first] = sessions[at]
        for first, session in sorted(due.items()):
            for earlier in session.results:
                out[earlier][-1] = now
            out.append([now, first, session.last + gap, session.n, session.total, sorted(out[r][1] for r in session.results), None])
            session.results = [len(out) - 1]
    return out


def session_results(parts: DataFrame, key: str, gap_s: float) -> DataFrame:
    """One row per emission from a log of :func:`session_parts`.

    ``emitted_at`` is the session's end or the arrival of a late reading that
    changes it; ``n`` and ``mean`` cover what had arrived by then (NaN without
    values).  ``replaces`` lists the starts of earlier results that this one
    takes the place of, and ``replaced_at`` is null for final results.
    """
    half = _half(gap_s)
    of_key = parts.schema[key]
    fields = ("emitted_at", "session_start", "session_end", "n", "total", "replaces", "replaced_at")
    kinds = [pa.int64()] * 4 + [pa.float64(), pa.list_(pa.int64()), pa.int64()]

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most stretches have a few parts only, so many of them share a batch.
        if (first := next(batches, None)) is None:
            return
        kind, batches = first.schema.field(0).type, chain([first], batches)
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), *(c.to_numpy().tolist() for c in batch.columns[1:])))
        emitted = ((owner, *result) for (owner, _), stretch in groupby(rows, itemgetter(0, 1))
                   for result in replay([part[2:] for part in stretch], 2 * half))
        while some := list(islice(emitted, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), [kind, *kinds])], [key, *fields])

    stretches = _merged(parts, key, half).select(key, "stretch", "arrival", "first", "last", "n", "total")
    out = stretches.repartition(key, "stretch").sortWithinPartitions(F.xxhash64(key, "stretch"), key, "stretch").mapInArrow(results, (
        f"`{key}` {of_key.dataType.simpleString()}, emitted_at bigint, session_start bigint, session_end bigint, n bigint, total double, "
        "replaces array<bigint>, replaced_at bigint"))
    time = lambda c: F.timestamp_micros(c)
    mean: Column = F.when(F.col("n") > 0, F.col("total") / F.col("n")).otherwise(F.lit(float("nan")))
    return out.select(key, *(time(F.col(c)).alias(c) for c in fields[:3]), "n", mean.alias("mean"),
                      F.transform("replaces", time).alias("replaces"), time(F.col("replaced_at")).alias("replaced_at"))

"""Per-key state kept across micro-batches with ``transformWithStateInPandas``.

State lives in the RocksDB state store, partitioned by key, and is
checkpointed with the query, so it survives a restart.  Each processor
bounds its state: by a timer, by emitting and clearing, or by the key space
itself (one row per device).
"""

from __future__ import annotations

import pickle
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorflow import schemas
from sensorflow.schemas import MEASURES

DAY_MS = 86_400_000
#: Bytes of a packed value.
DOUBLE = 8
READING_KEY = ["device_id", "timestamp", *MEASURES]


def _ms(ts: pd.Series) -> pd.Series:
    return (pd.to_datetime(ts, utc=True).astype("int64") // 1_000_000).astype("int64")


def _reading_keys(batch: pd.DataFrame) -> list[tuple]:
    cols = batch[READING_KEY].astype(object)
    return list(cols.where(cols.notna(), None).itertuples(index=False, name=None))


class FirstDeliveryWithin(StatefulProcessor):
    """Keeps a delivery unless a kept copy of the same reading arrived at most ``window_ms`` before it.

    Readings are grouped into hash buckets; a bucket's state maps each
    reading to the arrival time of its last kept copy, so each micro-batch
    costs one state read and one write per bucket rather than per reading.
    Entries are pruned once the arrival watermark has passed them by the
    window (they can no longer suppress a copy), on every batch and by a
    timer for idle buckets.
    """

    def __init__(self, window_ms: int = DAY_MS):
        self.window_ms = window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", "blob binary")

    def _load(self) -> dict:
        return pickle.loads(self.kept.get()[0]) if self.kept.exists() else {}

    def _save(self, seen: dict, watermark_ms: int) -> None:
        live = {k: t for k, t in seen.items() if t + self.window_ms >= watermark_ms}
        if live:
            self.kept.update((pickle.dumps(live),))
            self.handle.registerTimer(min(live.values()) + self.window_ms + 1)
        else:
            self.kept.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["received_at", "seq"], kind="stable")
        seen = self._load()
        keep = []
        for reading, arrived in zip(_reading_keys(batch), _ms(batch["received_at"])):
            last = seen.get(reading)
            if last is None or arrived - last > self.window_ms:
                keep.append(True)
                seen[reading] = int(arrived)
            else:
                keep.append(False)
        self._save(seen, timerValues.getCurrentWatermarkInMs())
        yield batch[keep][schemas.READINGS.fieldNames()]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._save(self._load(), timerValues.getCurrentWatermarkInMs())
        return iter([])

    def close(self) -> None:
        pass


def dedupe_within(readings: DataFrame, window_ms: int = DAY_MS, watermark: str = "1 hour",
                  buckets: int = 256) -> DataFrame:
    """Streaming removal of repeated deliveries remembered for ``window_ms`` after arrival.

    ``buckets`` spreads readings over state keys; size it so one bucket holds
    a manageable share of a window's distinct readings.
    """
    r = readings.withWatermark("received_at", watermark)
    # -0.0 and 0.0 are the same measurement; adding 0.0 gives them one hash.
    hashed = [F.col(c) + F.lit(0.0) if c != "device_id" else F.col(c) for c in READING_KEY]
    r = r.withColumn("_bucket", F.pmod(F.xxhash64(*hashed), F.lit(buckets)))
    return r.groupBy("_bucket").transformWithStateInPandas(
        statefulProcessor=FirstDeliveryWithin(window_ms), outputStructType=schemas.READINGS,
        outputMode="Append", timeMode="EventTime")


FIRED_OUT = T.StructType([T.StructField("device_id", T.StringType()),
                          T.StructField("fired_at", T.TimestampType()),
                          T.StructField("status", T.StringType()),
                          T.StructField("cleared", T.LongType())])


class ExpireOnSilence(StatefulProcessor):
    """Holds each key's values; after ``silence_ms`` of wall-clock silence clears them and emits 'fired'.

    The bag takes values as they come, packed by Arrow batch, so a worker never
    holds all that a key sends in a micro-batch.
    """

    def __init__(self, silence_ms: int = 30_000):
        self.silence_ms = silence_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bag = handle.getListState("bag", "packed binary")

    def handleInputRows(self, key, rows, timerValues):
        for batch in rows:
            values = batch["temperature"].dropna().to_numpy("float64")
            if len(values):
                self.bag.appendValue((values.tobytes(),))
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.silence_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        cleared = sum(len(packed) // DOUBLE for (packed,) in self.bag.get())
        self.bag.clear()
        fired = pd.Timestamp(expiredTimerInfo.getExpiryTimeInMs(), unit="ms", tz="UTC")
        yield pd.DataFrame({"device_id": [key[0]], "fired_at": [fired], "status": ["fired"],
                            "cleared": [cleared]})

    def close(self) -> None:
        pass


def expire_on_silence(readings: DataFrame, silence_s: float = 30) -> DataFrame:
    r = readings.where(F.col("device_id").isNotNull()).select("device_id", "temperature")
    return r.groupBy("device_id").transformWithStateInPandas(
        statefulProcessor=ExpireOnSilence(int(silence_s * 1000)), outputStructType=FIRED_OUT,
        outputMode="Append", timeMode="ProcessingTime")


RUNNING_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("device_id", T.StringType()),
                            T.StructField("running_count", T.LongType()),
                            T.StructField("max_time_seen", T.TimestampType())])


class RunningCountAndMax(StatefulProcessor):
    """Per key, each row's running count and the latest event time seen so far, in ``seq`` order.

    State is two numbers per key; each micro-batch is scanned with
    vectorised cumulative sums and maxima.  Micro-batches are taken to
    arrive in ``seq`` order, as a landing folder replayed in arrival order does.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "count long, max_us long")

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        count, max_us = self.totals.get() if self.totals.exists() else (0, None)
        us = pd.to_datetime(batch["event_time"], utc=True).astype("int64") // 1000
        us = us.where(batch["event_time"].notna())
        running = us.cummax()
        if max_us is not None:
            running = running.fillna(max_us).clip(lower=max_us)
        counts = count + pd.Series(range(1, len(batch) + 1), index=batch.index)
        new_max = running.iloc[-1] if len(running) else max_us
        self.totals.update((int(counts.iloc[-1]), None if pd.isna(new_max) else int(new_max)))
        yield pd.DataFrame({
            "seq": batch["seq"].astype("int64"), "device_id": batch["device_id"],
            "running_count": counts.astype("int64"),
            "max_time_seen": pd.to_datetime(running, unit="us", utc=True)})

    def close(self) -> None:
        pass


def running_count_and_max(readings: DataFrame) -> DataFrame:
    """Streaming running count and latest event time per device, for rows with a device id."""
    r = readings.where(F.col("device_id").isNotNull()).select("seq", "device_id", "event_time")
    return r.groupBy("device_id").transformWithStateInPandas(
        statefulProcessor=RunningCountAndMax(), outputStructType=RUNNING_OUT, outputMode="Append",
        timeMode="None")

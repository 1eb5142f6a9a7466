"""The bag that a key's silence clears."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd

from sensorflow.streaming.state import ExpireOnSilence


class Bag(list):
    """Stands in for the list state of a key."""

    appendValue = list.append
    appendList = list.extend

    def get(self):
        return iter(self)


def test_values_reach_the_bag_before_more_are_read():
    bag = Bag()
    handle = SimpleNamespace(getListState=lambda *_: bag, listTimers=lambda: [], registerTimer=lambda at: None)
    timer = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: 0, getExpiryTimeInMs=lambda: 30_000)
    kept = []

    def batches():
        for _ in range(3):
            kept.append(len(bag))
            yield pd.DataFrame({"device_id": ["a"] * 3, "temperature": [1.0, None, 2.0]})

    expiry = ExpireOnSilence()
    expiry.init(handle)
    assert list(expiry.handleInputRows(("a",), batches(), timer)) == []
    assert kept[0] == 0 < kept[1] < kept[2]
    (fired,) = expiry.handleExpiredTimer(("a",), timer, timer)
    assert fired["cleared"].tolist() == [6] and not bag

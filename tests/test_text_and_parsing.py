"""Report text, notification envelopes and recipe typing on rows built here."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re

import pytest

from sensorflow.functions.envelope import entity_columns, with_envelope
from sensorflow.functions.parsing import strict_double, strict_long
from sensorflow.functions.text import plain_decimal, report_sentence
from sensorflow.plans import reports
from sensorflow.plans.recipes import conform
from sensorflow.plans.notifications import first_entities, all_entities, notification_readings
from tests.oracle import duck


def test_plain_decimal_never_uses_exponents(spark):
    df = spark.createDataFrame([(32.0,), (1.0e7,), (1.0e-4,), (26.5,), (-999.0,), (1015.7599999999999,)], "x double")
    got = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert got == ["32.0", "10000000.0", "0.0001", "26.5", "-999.0", "1015.7599999999999"]
    assert all(float(a) == b for a, b in zip(got, [32.0, 1e7, 1e-4, 26.5, -999.0, 1015.7599999999999]))


def test_every_double_reads_back_from_its_plain_decimal(spark):
    values = [0.00012345678901234567, 1.2345678901234567e-30, -4.9e-324, 1.7976931348623157e308, 12345678.901234567, -1e22, 0.001, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert [float(g) for g in got] == values and not any("E" in g for g in got)


def test_text_after_a_body_is_malformed(spark):
    good = ['{"data": []}', ' {"data": [{"id": "a,}"}]}\n', '{}']
    bad = ['{"data": []},{"data": []}', '{"data": []}],[{"data": []}', '{"data": []}, "k":{}', '{"data": []} x', '[]', 'null', '', '{"data": 1}']
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r.valid for r in with_envelope(df).collect()] == [True] * len(good) + [False] * len(bad)


def test_number_text_ends_with_its_last_digit(spark):
    df = spark.createDataFrame([("3\n",), ("3",)], "t string")
    assert [tuple(r) for r in df.select(strict_long("t"), strict_double("t")).collect()] == [(None, None), (3, 3.0)]


def test_sentence_templates(spark):
    df = spark.createDataFrame([("R1", 30.0)], "id string, m double")
    assert df.select(report_sentence("temperature", "id", "m")).first()[0] == \
        "El nodo R1 ha enviado una temperatura media de: 30.0 grados"
    assert df.select(report_sentence("pressure", "id", "m")).first()[0] == \
        "El nodo R1 ha enviado una presion media de: 30.0 pascales"


# Bodies made up for the test, shaped like the broker's notifications.
VALID = ('{"data":[{"id":"R1","type":"Node","pressure":{"type":"Float","value":1013,"metadata":{}},'
         '"temperature":{"type":"Float","value":30,"metadata":{}}}],"subscriptionId":"sub-1"}')
TWO = ('{"data":[{"id":"R1","temperature":{"value":30}},{"id":"R2","temperature":{"value":31.5}}],'
       '"subscriptionId":"sub-1"}')
BODIES = [
    (1, VALID, True, 1),
    (2, VALID.replace("}}],", "}],"), False, None),          # entity left unclosed
    (3, TWO, True, 2),
    (4, '{"data": [], "subscriptionId": "s"}', True, 0),
    (5, '{"data":[{"id":"R1","humidity":{"value":3}}]}', True, 1),   # no requested attribute
    (6, VALID + " trailing", False, None),
    (7, VALID + VALID, False, None),
    (8, "null", False, None), (9, "[]", False, None), (10, "", False, None),
    (11, '{"data": {"id": "R1"}}', False, None),
    (12, '{"data":[{"id":"R1","temperature":{"value":"28.5"},"pressure":{"value":"n/a"}}]}', True, 1),
    (13, '  {"subscriptionId": 5}\n', True, 0),
    (14, '{"data":[{"id":7,"temperature":{"value":null},"pressure":{"value":1.5e3}}]}', True, 1),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, b) for i, b, _, _ in BODIES], "note_id long, body string")
    return with_envelope(df, "body")


def test_envelope_validity(parsed):
    got = {r["note_id"]: (r["valid"], r["n_entities"]) for r in parsed.collect()}
    assert got == {i: (v, n) for i, _, v, n in BODIES}


def test_first_and_all_entities(parsed):
    first = {r["note_id"]: (r["device_id"], r["temperature"], r["pressure"])
             for r in first_entities(parsed).select("note_id", *entity_columns("_e")).collect()}
    assert first[1] == ("R1", 30.0, 1013.0) and first[3] == ("R1", 30.0, None)
    assert first[12] == ("R1", None, None) and first[14] == (None, None, 1500.0)
    allrows = sorted((r["note_id"], r["pos"], r["device_id"], r["temperature"]) for r in
                     all_entities(parsed).select("note_id", "pos", *entity_columns("_e")).collect())
    assert (3, 1, "R2", 31.5) in allrows and (3, 0, "R1", 30.0) in allrows


def test_readings_of_all_entities_parse_a_body_once(spark):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    # A body made up for the test: entities without a usable id or temperature, and one without a time.
    odd = ('{"data":[1,null,{"id":7,"temperature":{"value":1}},{"id":"a","temperature":5},{"id":"b","temperature":{"value":"2"}},'
           '{"id":"c","temperature":{"value":3},"timestamp":{"value":1714521600.5}},{"id":"d","temperature":{"value":4.5},"timestamp":{"value":null}}]}')
    rows = [(i, start, b) for i, b, _, _ in BODIES] + [(20, start, odd)]
    notes = spark.createDataFrame(rows, "note_id long, received_at timestamp, body string")
    readings = notification_readings(with_envelope(notes, "body")).where("received_at <= event_time")
    found = sorted((r.note_id, r.pos, r.device_id, r.temperature, r.event_time.timestamp() - start.timestamp()) for r in readings.collect())
    assert found == [(1, 0, "R1", 30.0, 0), (3, 0, "R1", 30.0, 0), (3, 1, "R2", 31.5, 0), (20, 5, "c", 3.0, 0.5), (20, 6, "d", 4.5, 0)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        readings.explain()
    conditions = [line for line in plan.getvalue().splitlines() if "Filter" in line]
    assert plan.getvalue().count("parseJson") == 1 and not any("variant_get" in line for line in conditions)


def test_conform_recipe_lines(spark):
    # Recipe lines made up for the test, including unreadable quantities and costs.
    rows = [(1, "pie", "strawberry", "3", "1.5"), (2, "muffin", "blueberry", " 2 ", "2.0"),
            (3, "tart", "lemon", "1", ".5"), (4, "jam", "plum", None, "1.0"),
            (5, "  X ", None, "two", "1,5"), (6, "a", "b", "1.0", "$3"), (7, "a", "b", "99999999999999999999", "1.5.0"),
            (8, "a", "b", "+4", "-2e3"), (9, "a", "b", "", "NaN"), (10, "a", "b", "-0", "-Infinity")]
    df = spark.createDataFrame(rows, "line_id long, recipe string, fruit string, quantity string, unit_cost string")
    got = {r["line_id"]: (r["recipe"], r["quantity"], r["unit_cost"]) for r in conform(df).collect()}
    assert got[1] == ("pie", 3, 1.5) and got[2] == ("muffin", 2, 2.0) and got[3] == ("tart", 1, 0.5)
    assert got[4] == ("jam", None, 1.0) and got[5] == ("  X ", None, None)
    assert got[6][1:] == (None, None) and got[7][1:] == (None, None)
    assert got[8][1:] == (4, -2000.0) and got[9][1] is None and math.isnan(got[9][2])
    assert got[10][1:] == (0, float("-inf"))


def _number(sentence: str) -> float:
    return float(re.search(r"de: (\S+) (grados|pascales)$", sentence).group(1))


def test_report_text_reads_back_to_session_means(spark, sf001):
    lines = reports.write_report_text(spark, sf001).collect()
    want = duck(sf001).sql(reports.WRITE_REPORT_TEXT_SQL).fetchall()
    assert len(lines) == len(want)
    got = sorted((r[0].split(" ha ")[0], _number(r[0])) for r in lines)
    exp = sorted((w[0].split(" ha ")[0], _number(w[0])) for w in want)
    assert all(a[0] == b[0] and math.isclose(a[1], b[1], rel_tol=1e-9) for a, b in zip(got, exp))


def test_node_report_sentences_match_means(spark, sf001):
    out = reports.node_report(spark, sf001)
    rows = out.collect()
    for r in rows:
        if math.isnan(r["mean"]):
            assert math.isnan(_number(r["sentence"]))
        else:
            assert _number(r["sentence"]) == r["mean"]
    want = duck(sf001).sql(reports.NODE_REPORT_SQL).fetchall()
    assert len(rows) == len(want)
    assert all(r["device_id"] not in (None, "") for r in rows)


def test_ingest_splits_typed_readings_and_quarantine(spark):
    import datetime as dt
    from sensorflow.streaming import ingest
    stamp = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, stamp, b) for i, b, _, _ in BODIES],
                               "note_id long, received_at timestamp, body string")
    quarantined = sorted(r["note_id"] for r in ingest.malformed_notifications(df).collect())
    assert quarantined == sorted(i for i, _, valid, _ in BODIES if not valid)
    typed = {r["note_id"]: r for r in ingest.typed_first_entities(df).collect()}
    assert sorted(typed) == sorted(i for i, _, valid, n in BODIES if valid and n)
    assert typed[1]["temperature"] == 30.0 and typed[1]["pressure"] == 1013.0
    assert typed[1]["event_time"] == typed[1]["received_at"] and str(typed[1]["date"]) == "2024-03-04"
    assert typed[12]["temperature"] is None and typed[14]["device_id"] is None

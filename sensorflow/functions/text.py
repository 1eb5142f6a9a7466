"""Report text.

The report sentences are the project's Spanish templates, one per metric.
A mean is printed as a plain decimal that reads back to the same double;
whole numbers keep their ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report sentence templates, by metric: (device id, mean).
SENTENCE_TEMPLATES = {
    "temperature": "El nodo %s ha enviado una temperatura media de: %s grados",
    "pressure": "El nodo %s ha enviado una presion media de: %s pascales",
}


def plain_decimal(x) -> Column:
    """Double -> shortest decimal text that reads back to it, never in E notation.

    Spark prints large and small magnitudes as 1.25E7 and 1.25E-4; those get
    their point moved instead, which keeps every digit.
    """
    x = F.col(x) if isinstance(x, str) else x
    s = x.cast("string")
    sign = F.regexp_extract(s, "^-", 0)
    fraction = F.regexp_extract(s, r"\.(\d+)E", 1)
    digits = F.concat(F.regexp_extract(s, r"(\d)\.", 1), fraction)
    power = F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), F.regexp_replace(digits, "0+$", ""))
    whole = F.rpad(F.substr(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substr(digits, power + 2)
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def report_sentence(metric: str, device_id, mean) -> Column:
    device_id = F.col(device_id) if isinstance(device_id, str) else device_id
    return F.format_string(SENTENCE_TEMPLATES[metric], device_id, plain_decimal(mean))


def report_sentence_for(metric_col, device_id, mean) -> Column:
    """Sentence where the metric is a column ('temperature' or 'pressure')."""
    metric_col = F.col(metric_col) if isinstance(metric_col, str) else metric_col
    out = None
    for metric in SENTENCE_TEMPLATES:
        branch = report_sentence(metric, device_id, mean)
        out = F.when(metric_col == metric, branch) if out is None else out.when(metric_col == metric, branch)
    return out

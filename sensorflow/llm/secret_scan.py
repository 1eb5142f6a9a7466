"""Finding credentials in texts by pattern and by entropy, with built-in functions only.

Three patterns find assignments of passwords and keys, cloud access keys and
long hexadecimal strings.  Beyond them, strings of letters and digits count as
secrets if some window of them is close to random: a window slides over the
string, and the Shannon entropy of its characters follows from counts that
change by one character in and one out at each step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import free_name, read_documents
from sensorflow.llm.spans import let, match_spans

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_base64")


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet, and the entropy in bits per character above which a window of them is a secret."""
    kind: str
    pattern: str
    window: int
    least_entropy: float


#: Candidates hold a digit, which long words lack.  Windows of random characters average 3.6 and 4.1 bits here.
CLASSES = (
    CharacterClass("entropy_hex", r"(?<![A-Za-z0-9+/_=-])(?=[A-F]*[0-9])[0-9A-F]{24,}(?![A-Za-z0-9+/_=-])", 24, 3.0),
    CharacterClass("entropy_base64", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}", 24, 3.8),
)

#: Strings that look random and are not secret: numbers, UUIDs, alphabets, placeholders.
ALLOWED = (r"^[0-9+/_=-]+$"
           r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|(?i:0123456789|abcdefghij|example|placeholder|xxxxxx)")
#: Dates and paths in words have separators and lack this: letters next to digits, or over eight digits.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{9}"
SEPARATOR = r"[+/_=-]"


def allowed(candidate: Column) -> Column:
    return candidate.rlike(ALLOWED) | (candidate.rlike(SEPARATOR) & ~candidate.rlike(MIXED))


def window_entropy(text: Column, window: int) -> Column:
    """Greatest entropy, in bits per character, of any ``window`` neighbouring characters of an ASCII string.

    The counts of the current window are a string with one character per
    ASCII code, which changes in two places at each step.  ``window`` is at most 126.
    """
    weight = lambda n: n * math.log2(n) if n else 0.0
    # What one more character of a kind adds to the sum of n * log2(n), by how many there are.
    gains = F.array(*(F.lit(weight(n + 1) - weight(n)) for n in range(window + 1)))

    def over(codes: Column) -> Column:
        count_of = lambda counts, code: F.ascii(F.substr(counts, code + 1, F.lit(1))) - 1
        changed = lambda counts, code, count: F.overlay(counts, F.char(count + 1), code + 1, F.lit(1))

        def moved(state: Column, i: Column) -> Column:
            entered = let(count_of(state["counts"], F.get(codes, i)), lambda n: F.struct(
                changed(state["counts"], F.get(codes, i), n + 1).alias("counts"), (state["total"] + F.get(gains, n)).alias("total")))

            def left(now: Column) -> Column:
                return let(count_of(now["counts"], F.get(codes, i - window)), lambda n: F.struct(
                    changed(now["counts"], F.get(codes, i - window), n - 1).alias("counts"), (now["total"] - F.get(gains, n - 1)).alias("total")))

            return let(F.when(i < window, entered).otherwise(let(entered, left)), lambda now: F.struct(
                now["counts"].alias("counts"), now["total"].alias("total"),
                F.when(i >= window - 1, F.least(state["least"], now["total"])).otherwise(state["least"]).alias("least")))

        start = F.struct(F.repeat(F.char(F.lit(1)), F.lit(128)).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        least = F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, moved)["least"]
        return F.log2(F.lit(float(window))) - least / window

    return let(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.ascii(c)), over)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def secret_spans(text: Column) -> Column:
    """Array of ``(start, order, end, kind)`` by start and kind; positions count code points, ``end`` exclusive.

    Strings found by entropy are left out where they overlap a pattern's match
    or are allowed.
    """
    long_enough = F.filter(match_spans(text, ASSIGNMENT, 2), lambda s: F.char_length(s["value"]) >= ASSIGNED_CHARS)
    patterns = F.concat(_of_kind(long_enough, "assign"), _of_kind(match_spans(text, ACCESS_KEY), "access"), _of_kind(match_spans(text, HEX), "hex"))

    def with_entropy(base: Column) -> Column:
        free = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

        def random(of: CharacterClass) -> Column:
            found = F.filter(match_spans(text, of.pattern), lambda s: free(s) & ~allowed(s["value"]))
            return _of_kind(F.filter(found, lambda s: window_entropy(s["value"], of.window) >= of.least_entropy), of.kind)

        return F.array_sort(F.concat(base, *map(random, CLASSES)))

    return let(patterns, with_entropy)


def with_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the spans of all secrets in a column ``into``; a null text counts as empty."""
    return docs.withColumn(into, secret_spans(F.coalesce(text_col, F.lit(""))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spans_of: DataFrame, id_col: str, spans_col: str) -> DataFrame:
    of = lambda *kinds: F.filter(spans_col, lambda s: s["kind"].isin(*kinds))
    base = KINDS[:3]
    return spans_of.select(
        id_col, *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col(spans_col)).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    name = free_name("secrets", docs)
    return secret_report(with_secrets(docs, into=name), "doc_id", name)

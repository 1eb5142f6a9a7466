"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period, which no neighbouring word
extends.  Runs are found with an enhanced suffix array over words.  At the end
of each run of period ``p`` stand two suffixes, ``p`` apart, that share exactly
``p`` words.  They lie in one LCP interval of that depth, in different children
of it, so the suffixes of all but the largest child are tried: is the suffix
``depth`` words before or after in the interval too?  Each square found is
rotated left as far as it goes, and squares of the same stretch merge into a run.

All texts of a batch are sorted together, told apart by their first key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sensorflow.llm.batches import slices, split_words

MIN_WORDS = 24
MIN_EXPONENT = 3
#: Text that is searched at once, and suffixes tried at once.
BATCH_BYTES = 8_000_000
PAIRS = 2_000_000


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank of each key among the distinct ones, and how many there are."""
    order = np.argsort(keys, kind="stable")
    steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = steps
    return ranks, int(steps[-1]) + 1


class SuffixArray:
    """Suffixes of several texts by their words, sorted by doubling the compared length.

    ``levels[k]`` ranks the suffixes by their first ``2 ** k`` words, so two of
    them show at once whether the blocks that start there are equal.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> None:
        """``words`` and ``text`` hold a number per word, ``ends`` where the word's text ends."""
        self.words, self.text, n = words, text, len(words)
        ranks, distinct = _dense_ranks(text.astype(np.int64) * (int(words.max()) + 1) + words)
        self.levels, at, width = [ranks], np.arange(n), 1
        while distinct < n:
            inside = at + width < ends
            after = np.where(inside, ranks[np.minimum(at + width, n - 1)] + 1, 0)
            ranks, distinct = _dense_ranks(ranks.astype(np.int64) * (n + 1) + after)
            self.levels.append(ranks)
            width *= 2
        self.place = ranks
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[ranks] = at

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that different suffixes share from their start."""
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            x, y = a + shared, b + shared
            inside = np.maximum(x, y) < len(self.words)
            same = inside & (self.levels[k][np.where(inside, x, 0)] == self.levels[k][np.where(inside, y, 0)])
            shared[same] += 1 << k
        return shared

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree before two places of one text, ``a`` the earlier one."""
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            x, y = a - shared - (1 << k), b - shared - (1 << k)
            inside = x >= 0
            same = inside & (self.levels[k][np.where(inside, x, 0)] == self.levels[k][np.where(inside, y, 0)])
            shared[same] += 1 << k
        return shared


def lcp_intervals(shared: list[int]) -> np.ndarray:
    """Rows of depth, start, end, and start and end of the largest child, for each interval of depth 1 or more.

    ``shared[k]`` is what suffix ``k`` shares with the one before it; the last value is 0.
    """
    found, open_ = [], []  # open_: depth, start, and start and end of the largest child so far
    for k, depth in enumerate(shared):
        start = k - 1
        while open_ and open_[-1][0] > depth:
            top, left, big, big_end = open_.pop()
            # The last child ends here.
            found.append((top, left, k, start, k) if k - start > big_end - big else (top, left, k, big, big_end))
            start = left
        if depth:
            if not open_ or open_[-1][0] < depth:
                open_.append((depth, start, start, k))
            elif k - start > open_[-1][3] - open_[-1][2]:
                open_[-1] = (depth, open_[-1][1], start, k)
    return np.array(found, np.int64).reshape(-1, 5)


def branching_squares(array: SuffixArray) -> np.ndarray:
    """Start and period of each square that the next word does not continue."""
    n = len(array.words)
    shared = np.concatenate([[0], array.common_after(array.suffixes[:-1], array.suffixes[1:]), [0]])
    depth, start, end, big, big_end = lcp_intervals(shared.tolist()).T
    # Suffixes outside the largest child lie before and after it.
    depth, start, end = (np.concatenate([c, c]) for c in (depth, start, end))
    first, sizes = np.concatenate([start[:len(big)], big_end]), np.concatenate([big - start[:len(big)], end[:len(big)] - big_end])
    total, squares = np.cumsum(sizes), []
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(total // PAIRS)) + 1):
        of = np.repeat(part, sizes[part])
        step = np.arange(len(of)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        suffix, period = array.suffixes[first[of] + step], depth[of]
        for left, other in ((suffix, suffix + period), (suffix - period, suffix - period)):
            place = array.place[np.clip(other, 0, n - 1)]
            both = (other >= 0) & (other < n) & (start[of] <= place) & (place < end[of])
            squares.append(np.stack([left[both], period[both]], 1))
    squares = np.unique(np.concatenate(squares), axis=0)
    at, period = squares.T
    # Where both halves go on alike, the square is not the last one of its run.
    return squares[array.common_after(at, at + period) == period]


def find_runs(words: np.ndarray, text: np.ndarray, ends: np.ndarray, min_words: int, min_exponent: int) -> np.ndarray:
    """Rows of start, length and period, by start and period; arguments as for :class:`SuffixArray`."""
    array = SuffixArray(words, text, ends)
    at, period = branching_squares(array).T
    start = at - array.common_before(at, at + period)
    runs = np.stack([start, at + 2 * period - start, period], 1)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_exponent * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run shows again with multiples of its period.
    again = np.concatenate([[False], (runs[1:, :2] == runs[:-1, :2]).all(1)])
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def texts_that_repeat(words: np.ndarray, text: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the texts in which some ``width`` neighbouring words, a power of two, occur twice.

    Compares hashes, so a text may be named that repeats nothing.
    """
    mix = lambda h: (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    hashes, reach = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while reach < width:
        hashes, reach = mix(hashes[:-reach] * np.uint64(3) + hashes[reach:]), 2 * reach
    whole = np.arange(len(hashes)) + width <= ends[:len(hashes)]
    bits = np.uint64(int(text[-1]).bit_length())
    keys = np.sort(hashes[whole] >> bits << bits | text[:len(hashes)][whole].astype(np.uint64))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def runs_of_texts(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """Rows of text, start in it, length and period; text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.

    A run that is long enough starts with words that occur again one period
    later: at least ``min_words * (1 - 1 / min_exponent)`` of them.  Only texts
    that repeat so many words are sorted.
    """
    text, ends = (np.repeat(v, np.diff(bounds)) for v in (np.arange(len(bounds) - 1), bounds[1:]))
    again = -(-min_words * (min_exponent - 1) // min_exponent)
    width = 1 << (again.bit_length() - 1)
    chosen = texts_that_repeat(words, text, ends, width) if len(words) > width else np.zeros(0, np.int64)
    if not len(chosen):
        return np.zeros((0, 4), np.int64)
    kept = np.isin(text, chosen)
    sizes = np.diff(bounds)[chosen]
    begins = np.cumsum(sizes) - sizes
    runs = find_runs(words[kept], np.repeat(np.arange(len(chosen)), sizes), np.repeat(begins + sizes, sizes), min_words, min_exponent)
    of = np.searchsorted(begins, runs[:, 0], "right") - 1
    return np.column_stack([chosen[of], runs[:, 0] - begins[of], runs[:, 1:]])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for each row of ``docs``.

    ``runs`` lists start, length and period in words by start and period, for
    runs of at least ``min_words`` words and ``min_exponent`` periods.
    ``collapsed`` is the text with one period left of each run, its words joined
    by single spaces.  Null and blank texts have no runs and collapse to an empty
    text.  Texts are searched whole, the longest ones by themselves; memory grows
    with the longest text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, 1, BATCH_BYTES)):
            words, bounds = split_words(batch.column(1))
            runs = runs_of_texts(words.dictionary_encode().indices.to_numpy(), bounds, min_words, min_exponent)
            # Counts how many runs' later periods cover each word.
            cover = np.zeros(len(words) + 1, np.int64)
            begin = bounds[runs[:, 0]] + runs[:, 1]
            np.add.at(cover, begin + runs[:, 3], 1)
            np.add.at(cover, begin + runs[:, 2], -1)
            kept = np.cumsum(cover[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept))), " ")
            listed = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T.copy()], ["start", "length", "period"])
            places = np.searchsorted(runs[:, 0], np.arange(len(bounds))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.ListArray.from_arrays(pa.array(places), listed), collapsed],
                ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        search, f"id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first and then the shorter period
    counts; a document without runs has nulls there.
    """
    found = periodic_runs(docs, id_col, text_col)
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(more(top, run), run).otherwise(top))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

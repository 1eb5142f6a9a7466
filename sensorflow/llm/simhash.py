"""Near-duplicate groups by SimHash and ball hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles.  Two fingerprints at most ``max_bits`` apart
meet halfway: some value lies within half that distance of both.  So each
distinct fingerprint stands for all values within half the distance, the
values are shuffled by their leading bits, and fingerprints that share one
are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorflow.llm.components import connected_components
from sensorflow.llm.documents import free_name, read_documents, row_key

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Values that a task sorts at a time; a larger group is halved by its next bit.
SORTED_AT_ONCE = 2_000_000

#: Bits of each byte value, lowest first.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    # Count byte values at each of the eight places, then bits by byte value.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, row, fingerprint)``: ``row`` is the row's :func:`row_key`, the fingerprint a signed 64-bit integer.

    A null text counts as empty.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t or b"", shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.array(prints, np.uint64).view(np.int64))], names=["id", "row", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), row_key(id_col, text_col), F.col(text_col).cast("binary"))
            .mapInArrow(of_batches, f"id {kind}, row bigint, fingerprint bigint"))


def _flips(bits: int, most: int) -> np.ndarray:
    """Masks with at most ``most`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def links_at_prefix(prints: np.ndarray, prefix: int, prefix_bits: int, radius: int) -> np.ndarray:
    """Pairs of fingerprints that share a value within ``radius`` bits of both which starts with ``prefix``.

    A value shared by many fingerprints links them all to the least of them,
    which joins the same texts as all their pairs would.
    """
    rest = 64 - prefix_bits
    away = np.bitwise_count((prints >> np.uint64(rest)) ^ np.uint64(prefix)) if prefix_bits else np.zeros(len(prints), int)
    flips = {d: _flips(rest, radius - d) for d in range(radius + 1) if (away == d).any()}
    if sum(len(m) * int((away == d).sum()) for d, m in flips.items()) > SORTED_AT_ONCE and rest > 1 and len(prints) > 1:
        halves = []
        for longer in (prefix * 2, prefix * 2 + 1):
            near = np.bitwise_count((prints >> np.uint64(rest - 1)) ^ np.uint64(longer)) <= radius
            halves.append(links_at_prefix(prints[near], longer, prefix_bits + 1, radius))
        return np.unique(np.concatenate(halves), axis=0)
    low = prints & np.uint64((1 << rest) - 1)
    values, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for d, masks in flips.items():
        mine = np.flatnonzero(away == d)
        values.append((low[mine][:, None] ^ masks).ravel())
        owners.append(np.repeat(mine, len(masks)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(value)
    value, owner = value[order], owner[order]
    same = np.concatenate([[False], value[1:] == value[:-1]]) if len(value) else np.empty(0, bool)
    starts = np.flatnonzero(~same)
    group = np.cumsum(~same) - 1
    shared = np.flatnonzero(np.bincount(group, minlength=len(starts)) > 1)
    member = np.isin(group, shared) if len(shared) else np.zeros(len(group), bool)
    if not member.any():
        return np.empty((0, 2), np.uint64)
    group, owner = group[member], owner[member]
    first = np.concatenate([[True], group[1:] != group[:-1]])
    least = np.minimum.reduceat(owner, np.flatnonzero(first))[np.cumsum(first) - 1]
    pairs = np.unique(np.stack([least, owner], 1)[least != owner], axis=0)
    pairs = prints[pairs]
    return pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= 2 * radius]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: links between distinct ``fingerprint`` values at most ``max_bits`` apart.

    The links join exactly the fingerprints that all such pairs would join.
    ``max_bits`` must be even: only then do all fingerprints near one value lie
    within ``max_bits`` of each other.
    """
    if max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    radius = max_bits // 2
    values = len(_flips(64, radius)) * prints.count()
    prefix_bits = max(2, (values // SORTED_AT_ONCE).bit_length())
    prefixes = F.array([F.lit(int(m)) for m in _flips(prefix_bits, radius)])
    home = F.shiftrightunsigned("fingerprint", 64 - prefix_bits)
    routed = prints.select("fingerprint", F.explode(prefixes).alias("flip")).select("fingerprint", home.bitwiseXOR(F.col("flip")).alias("prefix"))

    def link(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        values = np.unique(group.column("fingerprint").to_numpy().view(np.uint64))
        pairs = links_at_prefix(values, key[0].as_py(), prefix_bits, radius)
        return pa.table({c: pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i, c in enumerate("ab")})

    return routed.groupBy("prefix").applyInArrow(link, "a bigint, b bigint").distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, group, first)``: the group of each distinct fingerprint and the first row that has it."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    distinct = prints.groupBy("fingerprint").agg(first).checkpoint()
    linked = connected_components(near_links(distinct, max_bits)).toDF("fingerprint", "group")
    return distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group", "fingerprint").alias("group"), "first")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, row, fingerprint, component)`` per row of ``docs``; ``component`` is the least id reachable over links.

    Equal fingerprints count once, however many rows have them.  Empty and
    null texts have fingerprint 0 and are linked like any other.  A component
    is null only if no row in it has an id.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = _groups(prints, max_bits)
    names = groups.groupBy("group").agg(F.min("first.id").alias("component"))
    names = groups.join(names, "group").select("fingerprint", "component")
    return prints.join(names, "fingerprint").select("id", "row", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the least id; rows without an id come last."""
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    row = free_name("row", docs)
    kept = _groups(prints, max_bits).groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    # A row stored twice has the same key twice.
    return (docs.withColumn(row, row_key(id_col, text_col)).join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))

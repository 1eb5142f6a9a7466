"""A prefix trie of conversations, for training that reads shared beginnings once.

A conversation may be forked from another one: it begins with that one's first
turns and goes on with its own.  Its text is never put together.  Each stored
turn has a hash, and a beginning of ``n`` turns is an element ``(n, sum of hash *
base ** place)`` of a monoid: two elements join by shifting the second sum by the
first length.  So the fingerprint of every beginning follows from running sums
over the stored turns of both conversations.

Beginnings with one fingerprint are a node.  Their last turns are compared by a
second part of the stored turns' digests, which are SHA-256, and so are the
nodes before them; a false match raises an error instead of merging two nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

PRIME = 2**31 - 1
#: One running sum for each base; together they are 93 bits.
BASES = (1_103_515_245, 1_664_525_021, 69_069_317)
WORD = r"[^\x20\x09-\x0D]+"
#: Nodes with more than this share of all beginnings are sent to all executors: a thousand at most.
HOT_SHARE = 0.001

SUMS = [f"sum{i}" for i in range(len(BASES))]
NODE = ["depth", *SUMS]
PARENT = [f"parent_{c}" for c in SUMS]


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2 ** 30: one table for each six bits of them."""
    result = F.lit(1).cast("long")
    for bit in range(0, 30, 6):
        table = F.expr("array(" + ", ".join(f"{pow(base, digit << bit, PRIME)}L" for digit in range(64)) + ")")
        result = result * F.get(table, F.shiftright(exponent, bit).bitwiseAND(F.lit(63))) % PRIME
    return result


def stored_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, running sums up to it, number of words and a part of its digest.

    Turns go by ``turn``, nulls first, then by role and text; null roles and texts are empty.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    bits = lambda digits: F.conv(F.substr("digest", F.lit(digits[0]), F.lit(digits[1])), 16, 10).cast("long")
    placed = (turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
              .withColumn("place", F.row_number().over(order) - 1)
              .withColumn("digest", F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), bits((30, 15)).alias("digest"),
        *(F.pmod(F.sum(bits((1 + 7 * i, 7)) * _power(base, F.col("place")) % PRIME).over(so_far), F.lit(PRIME)).alias(SUMS[i])
          for i, base in enumerate(BASES)))


def beginnings(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """A row for each conversation and depth, from 0, with the fingerprint there and before.

    ``turns`` come from :func:`stored_turns`.  ``forks`` names for a
    conversation the ``base_id`` that it begins with and ``head_turns``, the
    number of turns it takes from there in place of as many of its own.
    """
    of_base = turns.select(F.col("conv_id").alias("base_id"), "place", "words", "digest", *SUMS)
    heads = (forks.join(of_base, "base_id").where(F.col("place") < F.col("head_turns"))
             .select("conv_id", (F.col("place") + 1).alias("depth"), "words", "digest", *SUMS))
    joints = heads.groupBy("conv_id").agg(F.max("depth").alias("joint"), *(F.max_by(c, "depth").alias(f"head_{c}") for c in SUMS))
    own = (turns.join(forks, "conv_id", "left").join(joints, "conv_id", "left")
           .withColumns({"joint": F.coalesce("joint", F.lit(0)), "head_turns": F.coalesce("head_turns", F.lit(0))}))
    skipped = F.col("place") == F.col("head_turns") - 1
    own = own.withColumns({f"skipped_{c}": F.coalesce(F.max(F.when(skipped, F.col(c))).over(Window.partitionBy("conv_id")), F.lit(0)) for c in SUMS})

    def joined(sums: str, base: int) -> Column:
        suffix = F.pmod(F.col(sums) - F.col(f"skipped_{sums}"), F.lit(PRIME))
        shift = _power(pow(base, -1, PRIME), F.col("head_turns") - F.col("joint"))
        return (F.coalesce(f"head_{sums}", F.lit(0)) + suffix * shift % PRIME) % PRIME

    tails = own.where(F.col("place") >= F.col("head_turns")).select(
        "conv_id", (F.col("place") - F.col("head_turns") + F.col("joint") + 1).alias("depth"), "words", "digest",
        *(joined(c, base).alias(c) for c, base in zip(SUMS, BASES)))
    empty = turns.where("place = 0").select("conv_id", *(F.lit(0).cast(t).alias(c) for c, t in [
        ("depth", "int"), ("words", "long"), ("digest", "long"), *((c, "long") for c in SUMS)]))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    return empty.unionByName(heads).unionByName(tails).select(
        "*", F.lead("depth").over(by_depth).isNull().alias("ends"), *(F.lag(c).over(by_depth).alias(f"parent_{c}") for c in SUMS))


def _verified(value: Column) -> Column:
    """``value``, if all members of a node have equal last turns and one node before."""
    alike = F.lit(True)
    for column in ("digest", *PARENT):
        alike = alike & F.min(column).eqNullSafe(F.max(column))
    return F.when(alike, value).otherwise(F.raise_error("different conversations have one fingerprint").cast("long"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end at each node.

    Ids are hashed as they stream by, so a node may have any number of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, text = None, hashlib.sha256()
        rows = lambda done: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
        for batch in batches:
            done = []
            *keys, ids = (c.to_pylist() for c in batch.columns)
            for key, conv in zip(zip(*keys), ids):
                if key == node:
                    text.update(b",%d" % conv)
                    continue
                if node is not None:
                    done.append((*node, text.hexdigest()))
                node, text = key, hashlib.sha256(b"%d" % conv)
            if done:
                yield rows(done)
        if node is not None:
            yield rows([(*node, text.hexdigest())])

    sums = ", ".join(f"{c} bigint" for c in SUMS)
    return (ends.select(F.col("depth").cast("long").alias("depth"), *SUMS, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(digest, f"depth bigint, {sums}, ends_sha256 string"))


def conversation_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    ``turns`` has ``conv_id, turn, role, text`` and ``forks`` at most one row
    ``conv_id, base_id, head_turns`` per conversation.  A node is named by its
    smallest member, ``conv_id``, and ``depth``.  ``saved_tokens`` counts the words
    that need not be read again in the node and below it.  Repeated turns count
    each time; without turns there are no nodes.
    """
    members = beginnings(stored_turns(turns).checkpoint(), forks).checkpoint()
    # Each node's own values go to its smallest member, whose beginnings lead to it.
    nodes = members.groupBy(*NODE).agg(_verified(F.count(F.lit(1))).alias("n"), F.min("conv_id").alias("conv_id"),
                                       F.min("words").alias("words"), F.bool_and("ends").alias("leaf"))
    values = nodes.select("conv_id", "depth", ((F.col("n") - 1) * F.col("words")).alias("saved"), F.col("leaf").cast("long").alias("leaves"),
                          F.lit(1).cast("long").alias("nodes"))
    below = Window.partitionBy("conv_id").orderBy("depth").rangeBetween(0, Window.unboundedFollowing)
    next_ = Window.partitionBy("conv_id").orderBy("depth").rangeBetween(1, 1)
    summed = (members.select("conv_id", *NODE, *PARENT, F.lit(True).alias("member"))
              .unionByName(values, allowMissingColumns=True)
              .select("*", F.sum("saved").over(below).alias("saved_below"), F.sum("leaves").over(below).alias("leaves_below"),
                      F.sum("nodes").over(next_).alias("next_nodes")).where("member"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    trie = summed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), total("next_nodes"), total("leaves_below"), total("saved_below"),
        *(F.min(c).alias(c) for c in PARENT)).checkpoint()

    parents = trie.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), "n_convs",
                          *(F.col(c).alias(p) for c, p in zip(SUMS, PARENT)))
    hot = F.col("n_convs") > HOT_SHARE * members.count()
    many, few = F.broadcast(parents.where(hot).drop("n_convs")), parents.where(~hot).drop("n_convs")
    step = ["depth", *PARENT]
    placed = trie.join(many, step).unionByName(trie.join(many, step, "left_anti").join(few, step, "left"), allowMissingColumns=True)
    return placed.join(end_digests(members.where("ends")), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("next_nodes").alias("n_children"),
        F.col("leaves_below").alias("n_leaves"), F.col("saved_below").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

"""Scoring texts with an interpolated bigram model, learned from the corpus itself.

The probability of a word mixes its relative frequency after the word before
it, its relative frequency anywhere, and a uniform share.  The weights of the
mixture depend on how often the word before was seen.  They are learned by
expectation-maximisation on texts that are held out: each block of them is
judged by the counts of everything else.

Texts are gathered into blocks of about ``BLOCK_TOKENS`` words, kept as numbers.
A block asks for the counts of its distinct words and word pairs, sorted by
hash and cut into ranges; each range is added up in one task, and the totals go
back to the blocks.  So the corpus is read once, each distinct pair of a block
is shuffled once, and no table of counts has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import read_documents

#: Words per block and per range.  Blocks times ranges bounds the pieces shuffled, so raise it with the corpus.
BLOCK_TOKENS = 2_000_000
#: One in so many training texts is held out to learn the weights, and counted afterwards like the others.
TUNING_PART = 10
#: Steps per doubling at which relative frequencies are told apart while learning weights.
STEPS = 8
NEVER = -(2**15)

END = np.uint64(xxhash.xxh64_intdigest(b""))
BUCKETS = 64

BLOCKS = "block bigint, tuning boolean, ids array<bigint>, train array<boolean>, lengths array<int>, words binary, codes binary"
RESULT = ("id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def squeeze(numbers: np.ndarray) -> bytes:
    """Compresses whole numbers of one type; equal high bytes lie together and nearly vanish."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes(), 1)


def expand(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def squeeze_sorted(numbers: np.ndarray) -> bytes:
    return squeeze(np.diff(numbers, prepend=np.uint64(0)))


def expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data, np.uint64), dtype=np.uint64)


def text_blocks(docs: DataFrame, id_col: str, text_col: str, train: Column) -> DataFrame:
    """The texts as word numbers, many texts to a row."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        waiting: dict[bool, list] = {False: [], True: []}
        sizes = {False: 0, True: 0}

        def block(tuning: bool) -> pa.RecordBatch:
            nonlocal made
            made += 1
            ids, trains, tokens = zip(*waiting[tuning])
            waiting[tuning], sizes[tuning] = [], 0
            words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
            return pa.RecordBatch.from_pylist([{
                "block": made, "tuning": tuning, "ids": ids, "train": trains, "lengths": list(map(len, tokens)),
                "words": squeeze_sorted(words), "codes": squeeze(codes.astype(np.uint32))}], schema)

        for batch in batches:
            for id_, text, trained, tuning in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").lower().split()
                tokens = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                waiting[tuning].append((id_, trained, np.append(tokens, END)))
                sizes[tuning] += len(words) + 1
                if sizes[tuning] >= BLOCK_TOKENS:
                    yield block(tuning)
        for tuning in (False, True):
            if waiting[tuning]:
                yield block(tuning)

    schema = pa.schema([("block", pa.int64()), ("tuning", pa.bool_()), ("ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                        ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("codes", pa.binary())])
    tuning = train & (F.pmod(F.xxhash64(F.lit("tuning"), F.col(id_col)), F.lit(TUNING_PART)) == 0)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"), train, tuning).mapInArrow(gather, BLOCKS)


class Block:
    """Words and word pairs of a block of texts."""

    def __init__(self, row: dict) -> None:
        self.lengths = np.array(row["lengths"], np.int64)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.train = np.array(row["train"], bool)[self.text]
        self.words, self.code = expand_sorted(row["words"]), expand(row["codes"], np.uint32)
        ends = np.cumsum(self.lengths) - 1
        before = np.roll(self.code, 1)
        before[np.concatenate([[0], ends[:-1] + 1])] = np.searchsorted(self.words, END)  # a text follows the end of another
        self.before = before
        left, right = self.words[before], self.words[self.code]
        mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.pair = np.unique(mixed ^ (mixed >> np.uint64(32)), return_inverse=True)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words, self.pairs

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the block's training texts hold each word and each pair."""
        return (np.bincount(self.code[self.train], minlength=len(self.words)), np.bincount(self.pair[self.train], minlength=len(self.pairs)))


def _range_edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of ``2 ** bits`` equal ranges of hashes begins in sorted keys, and the end."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def corpus_counts(blocks: DataFrame, range_bits: int) -> DataFrame:
    """``(block, order, range, totals, distinct)``: totals over all training texts for each block's sorted keys.

    ``order`` is 1 for words and 2 for pairs.  ``distinct``, how many keys of
    the range training texts hold, stands in one row of each range.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for order, keys, counts in zip((1, 2), block.keys(), block.counts()):
                    edges = _range_edges(keys, range_bits)
                    out = [{"order": order, "range": r, "block": row["block"], "keys": squeeze_sorted(keys[a:b]),
                            "counts": squeeze(counts[a:b].astype(np.uint32))} for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                    yield pa.RecordBatch.from_pylist(out, asked)

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        keys = [expand_sorted(row["keys"]) for row in rows]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate([expand(row["counts"], np.uint32) for row in rows]), len(distinct)).astype(np.uint64)
        parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.Table.from_pylist([{
            "block": row["block"], "order": row["order"], "range": row["range"], "totals": squeeze(part),
            "distinct": int((totals > 0).sum()) if i == 0 else 0} for i, (row, part) in enumerate(zip(rows, parts))], answered)

    asked = pa.schema([("order", pa.int32()), ("range", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([("block", pa.int64()), ("order", pa.int32()), ("range", pa.int64()), ("totals", pa.binary()), ("distinct", pa.int64())])
    return (blocks.mapInArrow(ask, "order int, range bigint, block bigint, keys binary, counts binary").groupBy("order", "range")
            .applyInArrow(add_up, "block bigint, order int, range bigint, totals binary, distinct bigint"))


def _totals(answers: pa.Table, order: int) -> np.ndarray:
    rows = sorted((r["range"], r["totals"]) for r in answers.to_pylist() if r["order"] == order)
    return np.concatenate([expand(data, np.uint64) for _, data in rows]).astype(np.int64)


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else 1 more than the whole binary logarithm of its count."""
    return np.frexp(context.astype(np.float64))[1]


def learn_weights(blocks: DataFrame, answers: DataFrame, train_tokens: int, distinct: int) -> np.ndarray:
    """Weights of pair, word and uniform share for each bucket of context counts.

    The held-out words come together as a table of how many fall into each
    bucket and each step of the two relative frequencies.  Its size depends on
    the number of steps, not on the corpus.
    """
    def tally(block: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in block.to_pylist():
            own = Block(row)
            words, pairs = (_totals(answers, order) - counts for order, counts in zip((1, 2), own.counts()))
            context = words[own.before]
            with np.errstate(divide="ignore", invalid="ignore"):
                steps = [np.where(n > 0, np.rint(STEPS * np.log2(n / of)), NEVER).astype(np.int64)
                         for n, of in ((pairs[own.pair], context), (words[own.code], train_tokens))]
            cells, counts = np.unique(np.stack([_bucket(context), *steps], 1), axis=0, return_counts=True)
            out.append(pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": counts}))
        return pa.concat_tables(out)

    tuning = blocks.where("tuning")
    table = (tuning.groupBy("block").cogroup(answers.join(F.broadcast(tuning.select("block")), "block", "left_semi").groupBy("block"))
             .applyInArrow(tally, "bucket bigint, pair bigint, word bigint, n bigint")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    share = lambda steps: np.where(steps == NEVER, 0.0, 2.0 ** (steps / STEPS))
    return maximise(table["bucket"].to_numpy(np.int64), table["n"].to_numpy(float), np.stack(
        [share(table["pair"].to_numpy(float)), share(table["word"].to_numpy(float)), np.full(len(table), 1 / (distinct + 1))], 1))


def maximise(bucket: np.ndarray, n: np.ndarray, shares: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation of mixture weights per bucket; row 0, for unseen contexts, never uses pairs."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for _ in range(rounds):
        mixed = weights[bucket] * shares
        due = n[:, None] * mixed / mixed.sum(1, keepdims=True)
        # One imagined word, split as now, keeps buckets without words and weights above 0.
        found = weights + np.stack([np.bincount(bucket, due[:, k], BUCKETS) for k in range(3)], 1)
        weights = found / found.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: token counts and log10 probabilities under a model of the rows where ``train`` holds.

    A token is a word with A-Z lowered, or the end of a text.  ``base_score`` is
    a word-frequency model with half a count added to each token, ``score`` the
    interpolated model.  Null and empty texts have the end alone.
    """
    blocks = text_blocks(docs, id_col, text_col, F.coalesce(train, F.lit(False))).checkpoint()
    sizes = F.arrays_zip(F.col("train").alias("train"), F.col("lengths").alias("n"))
    all_tokens, train_tokens = blocks.agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)),
        F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + F.when(x["train"], x["n"]).otherwise(0)))).first()
    range_bits = ((all_tokens or 0) // BLOCK_TOKENS).bit_length()
    answers = corpus_counts(blocks, range_bits).checkpoint()
    distinct = answers.where("order = 1").agg(F.sum("distinct")).first()[0] or 0
    train_tokens = train_tokens or 0
    weights = learn_weights(blocks, answers, max(1, train_tokens), distinct)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in block.to_pylist():
            own = Block(row)
            words, pairs = _totals(answers, 1), _totals(answers, 2)
            count, context = words[own.code], words[own.before]
            base = np.log10((count + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
            weight = weights[_bucket(context)]
            mixed = (weight[:, 0] * pairs[own.pair] / np.maximum(context, 1) + weight[:, 1] * count / max(1, train_tokens)
                     + weight[:, 2] / (distinct + 1))
            by_text = lambda values: np.bincount(own.text, values, len(own.lengths))
            out.append(pa.table({
                "id": pa.array(row["ids"], pa.int64()), "held_out": ~np.array(row["train"], bool), "n_tokens": own.lengths,
                "n_known": by_text(count > 0).astype(np.int64), "train_tokens": np.full(len(own.lengths), train_tokens),
                "base_score": by_text(base), "score": by_text(np.log10(mixed))}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, RESULT)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model of four fifths of them, chosen by a checksum of their id."""
    train = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 != 1
    return score_texts(read_documents(spark, tables_dir), train).withColumnRenamed("id", "doc_id")

"""Tokenizers, packing and token counts against the libraries they must agree with."""

from __future__ import annotations

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from sensorflow.llm import byte_bpe, packing
from sensorflow.llm.documents import tokenizer_file
from sensorflow.llm.remembered import LONGEST_KEY, Remembered
from sensorflow.llm.token_counts import PieceCounter, token_counts
from tests.llm.rows import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
PARTS = [" ", "  ", "\n", "\t", "a", "b", "the", "of,", "é", "漢", "ñ", "😀", "\x1c", "\x85", "　", "1", "23", "'s", "'", "!", "?!", "ing", "́", "ß", "İ"]


def odd_strings(n: int) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choices(PARTS, k=rng.randrange(20))) for _ in range(n)]


def test_byte_bpe_equals_tiktoken(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(path)
    for text in odd_strings(3000):
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bpe.decode(ids).decode() == text
    rows = odd_texts()
    out = byte_bpe.encode_documents(documents(spark, rows), path, with_offsets=True)
    out = out.withColumn("back", byte_bpe.decoded(out.ids, path).cast("string")).collect()
    assert sorted(r.back for r in out) == sorted(t or "" for _, t in rows)
    for r in out:
        offsets = np.frombuffer(r.offsets, "<u4").reshape(-1, 2)
        assert len(offsets) == r.n_tokens == len(r.ids) // 4
        assert (offsets[:, 1] > offsets[:, 0]).all() and (not r.n_tokens or offsets[-1, 1] == len(r.back))


def test_offsets_of_a_split_character():
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = "a\U0001f9ffb"
    starts, ends = bpe.offsets(text.encode(), bpe.encode(text)).T.tolist()
    assert starts[0] == 0 and ends[-1] == 3 and set(starts[1:-1]) <= {1} and set(ends[1:-1]) <= {2}


def test_round_trip_covers_the_offsets(spark, tmp_path):
    documents(spark, [(1, "plain words"), (2, "naïve 漢字"), (3, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    made = [(i, bytearray(bpe.offsets(text.encode(), bpe.encode(text)).tobytes())) for i, text in ((1, "plain words"), (2, "naïve 漢字"), (3, ""))]
    expected = spark.createDataFrame(made, "i bigint, offsets binary").select("i", F.xxhash64("offsets"))
    found = byte_bpe.round_trip(spark, str(tmp_path)).select("doc_id", "offsets_xxhash64")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_pieces_and_packing(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    rows = odd_texts() + [(10_000 + i, t) for i, t in enumerate(odd_strings(300))] + [(20_000, "a <|endoftext|> b <|ENDOFTEXT|>")]
    expected = []
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        for n, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            expected.append((i, n, at, len(part), np.array(part, "<u4").tobytes()))
    pieces = packing.token_pieces(documents(spark, rows), path, capacity=capacity)
    packed = packing.pack(pieces, capacity=capacity).collect()
    assert sorted((tuple(r)[:5] for r in packed), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * sum(e[3] for e in expected) / capacity + 2
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_packed_documents_hold_their_tokens(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), odd_texts()
    packed = packing.pack_documents(documents(spark, rows), path).collect()
    texts = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= packing.SEQUENCE_TOKENS
        texts[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    expected = defaultdict(list)
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID]
        expected[i] += [(n, ids[at:at + packing.SEQUENCE_TOKENS]) for n, at in enumerate(range(0, len(ids), packing.SEQUENCE_TOKENS))]
    assert {i: sorted(found) for i, found in texts.items()} == {i: sorted(made) for i, made in expected.items()}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_each_placement_has_the_least_sum_of_squares():
    rng = np.random.default_rng(2)
    lengths, capacity = rng.integers(1, 21, 200), 20
    sequence, offset = packing.sum_of_squares(lengths, capacity)
    free: dict[int, int] = {}
    cost = lambda spaces: sum(list(spaces).count(s) ** 2 for s in set(spaces) if s)
    for size, number, at in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        choices = {space: cost([*free.values(), capacity - size]) if space == capacity else
                   cost([v for k, v in free.items() if k != next(k for k, v in free.items() if v == space)] + [space - size])
                   for space in {capacity, *(v for v in free.values() if v >= size)}}
        space = free.get(number, capacity)
        assert at == capacity - space and choices[space] == min(choices.values())
        free[number] = space - size


def test_token_counts_equal_the_unigram_model(spark):
    import sentencepiece
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    reference, counter = Tokenizer(models.Unigram(pieces, 0, True)), PieceCounter(path)
    expected = lambda t: len(reference.encode("▁" + t.replace(" ", "▁")).ids) if t else 0
    for text in odd_strings(2000):
        assert counter.count(text) == expected(text), text
    rows = [(i, t) for i, t in odd_texts() if t is None or len(t) < 5000]
    found = sorted((tuple(r) for r in token_counts(documents(spark, rows), path).collect()), key=str)
    assert found == sorted(((i, expected(t or "")) for i, t in rows), key=str)


def test_encoded_texts_leave_in_small_batches(spark, monkeypatch):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = documents(spark, [(i, "many words and more " * 50) for i in range(40)]).coalesce(1)
    whole = byte_bpe.encode_documents(docs, path).collect()
    monkeypatch.setattr(byte_bpe, "BATCH_BYTES", 1000)
    small = byte_bpe.encode_documents(docs, path).collect()
    assert sorted(small) == sorted(whole) and len(small) == 40


def test_remembered_values_are_bounded_by_bytes():
    store = Remembered(lambda key, known: key * 2, most_bytes=10_000)
    assert all(store[f"{i}"] == f"{i}{i}" for i in range(1000)) and store.bytes <= 10_000 and 0 < len(store) < 1000
    long = "x" * (LONGEST_KEY + 1)
    assert store[long] == long * 2 and long not in store


def test_tokens_of_empty_tables_and_long_texts(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.encode_documents(documents(spark, []), path).count() == 0
    assert token_counts(documents(spark, []), tokenizer_file("piece_bpe_32k.model")).count() == 0
    long = documents(spark, [(1, "abcdefgh" * 125_000), (2, "a b " * 250_000)])
    out = byte_bpe.encode_documents(long, path)
    assert {r.id: len(r.back) for r in out.select("id", byte_bpe.decoded(out.ids, path).alias("back")).collect()} == {1: 10**6, 2: 10**6}
    assert all(r.n_tokens > 0 for r in token_counts(long, tokenizer_file("piece_bpe_32k.model")).collect())

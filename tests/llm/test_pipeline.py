"""The corpus pipeline on a small made-up corpus: what each stage drops, changes and keeps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sensorflow.llm.documents import tokenizer_file
from tests.llm.rows import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(rng: random.Random, sentences: int = 8) -> str:
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 9)))
    return "\n".join(" ".join(rng.choice([word, word, word, lambda: rng.choice(["the", "of", "and"])])() for _ in range(12)) + "." for _ in range(sentences))


def test_every_stage_takes_effect_and_tokens_stay(spark, tmp_path):
    rng = random.Random(4)
    shared = "All rights to this page are reserved by the publisher of the site."
    texts = {i: prose(rng) for i in range(12)}
    texts |= {i: f"{prose(rng)}\n{shared}" for i in range(20, 24)}
    texts |= {30: texts[0], 31: "buy now " * 60, 32: f"{prose(rng)}\nWrite to jo.doe@firm.example.org, says Mr Brown.", 33: prose(rng, 400)}
    documents(spark, [*texts.items(), *((i and i + 1000, t) for i, t in odd_texts())]).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer, found = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), defaultdict(list)
    for r in sorted(out, key=lambda r: r.piece):
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    text = {i: tokenizer.decode(ids[:-1]) for i, ids in found.items() if i in texts}
    assert 31 not in found and len({0, 30} & set(found)) == 1
    assert set(range(1, 12)) | {20, 21, 22, 23, 32, 33} <= set(found)
    assert [i for i in range(20, 24) if "reserved" in text[i]] == [23]
    assert "jo.doe" not in text[32].replace(" ", "") and "brown" not in text[32] and "mr" in text[32]
    for i in (*range(1, 12), 33):
        assert found[i] == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]


def test_stages_keep_the_columns_of_documents_and_take_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (none, documents(spark, odd_texts())):
            out = stage(spark, docs, str(tmp_path))
            assert out.schema.simpleString() == docs.schema.simpleString() and out.count() <= docs.count(), name
    none.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

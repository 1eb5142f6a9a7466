"""Line dedup and SimHash groups against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from sensorflow.llm import line_dedup, simhash
from sensorflow.llm.components import connected_components
from tests.llm.rows import documents, odd_texts

BLANKS = " \t\n\x0b\f\r"


def kept_by_brute_force(rows, min_chars=20, min_docs=3):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(BLANKS).translate(low)
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    gone = lambda i, k: len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != (-1 if i is None else i)
    return [(i, "\n".join(line for line in (t or "").split("\n") if not gone(i, key(line)))) for i, t in rows]


def test_lines_match_brute_force(spark):
    notice = "This notice stands in very many documents."
    rows = odd_texts() + [(100 + i, f"own line number {i} of this text\n{notice}  \n{'short'}\n{notice.upper()}") for i in range(300)]
    rows += [(500, "shared by just two documents"), (501, "shared by just two documents")]
    out = line_dedup.drop_repeated_lines(documents(spark, rows).withColumnRenamed("source", "keep"), count_col="n")
    assert out.columns == ["doc_id", "text", "lang", "keep", "n_chars", "n"]
    found = sorted(((r.doc_id, r.text or "") for r in out.collect()), key=str)
    assert found == sorted(kept_by_brute_force(rows), key=str)


def test_a_line_that_spans_tasks_is_settled():
    rows = [(1, 1, doc, doc, 0) for doc in range(9, 0, -1)] + [(2, 2, 5, 5, 1), (2, 2, 4, 4, 1)]
    for cut in range(len(rows) + 1):
        marks = [m for part in (rows[:cut], rows[cut:]) for m in line_dedup.later_occurrences(part, 3)]
        holders = defaultdict(set)
        for kind, a, b, _, _, docs in marks:
            if kind == line_dedup.SUMMARY:
                holders[a].update(docs)
        dropped = {(a, owner) for kind, a, b, owner, _, docs in marks if kind == line_dedup.DROPPED
                   or kind == line_dedup.OPEN and len(holders[a]) >= 3 and docs[0] != max(holders[a])}
        assert dropped == {(1, doc) for doc in range(1, 9)}, cut


def test_keep_bitmap_keeps_lines_past_its_end():
    import zlib
    assert line_dedup.keep_lines(b"a\nb\nc\nd\ne\nf\ng\nh\ni", zlib.compress(bytes([0b10111111]))) == b"a\nc\nd\ne\nf\ng\nh\ni"


def plain_simhash(text: str, k: int = 4) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=300)) for _ in range(12)]
    rows = odd_texts() + [(1000 + i, t) for i, t in enumerate(base)]
    for n, t in enumerate(base * 4):
        words = t.split()
        words[rng.randrange(300)] = "changed"
        rows.append((2000 + n, " ".join(words)))
    prints = [plain_simhash(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    least = lambda g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None)
    expected = sorted(((i, p, least(g)) for (i, _), p, g in zip(rows, prints, group)), key=str)
    docs = documents(spark, rows)
    found = [(r.id, r.fingerprint % 2**64, r.component) for r in simhash.near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == expected
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(group))


def test_split_ranges_find_the_same_links(monkeypatch):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = seeds ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))
    prints = np.unique(np.concatenate([seeds, near]))
    whole = simhash.links_at_prefix(prints, 0, 0, 2)
    monkeypatch.setattr(simhash, "SORTED_AT_ONCE", 20_000)
    halves = simhash.links_at_prefix(prints, 0, 0, 2)
    assert len(whole) >= 40 and {tuple(p) for p in whole.tolist()} == {tuple(p) for p in halves.tolist()}


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(1,)], "fingerprint bigint"), 3)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(100, 140)] + [(3, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 50 for i in range(50, 91)}, 7: 7, **{i: 7 for i in range(100, 140)}}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")

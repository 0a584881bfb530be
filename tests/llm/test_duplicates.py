"""Near-duplicate groups, repeated passages and benchmark passages against brute force."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pricetide.llm import benchmark_passages, repeated_passages, simhash_groups
from pricetide.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{i}" for i in range(400)]


def passage(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, most):
    """Smallest id reachable, by plain search over all pairs."""
    result = {}
    for start in sorted(prints):
        if start in result:
            continue
        waiting = [start]
        while waiting:
            at = waiting.pop()
            if at not in result:
                result[at] = start
                waiting += [x for x in prints if (prints[x] ^ prints[at]).bit_count() <= most]
    return result


def test_simhash_groups_match_all_pairs(documents):
    long = passage(1, 3000)
    rows = [(i, " ".join(passage(i, 40))) for i in range(10, 30)]
    rows += [(i, " ".join([*long[:i * 7], "new", *long[i * 7 + 1:]])) for i in range(40, 60)]
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "ONE"), (5, "one"), (6, "É É"), (7, "é é"), (7, "é é")]
    found = simhash_groups.group_by_simhash(documents(rows)).collect()
    prints = {i: plain_simhash(t) for i, t in rows}
    expected = groups(prints, 3)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", expected[i]) for i, p in prints.items()}
    kept = simhash_groups.keep_one_per_group(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_crowded_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash_groups, "BLOCK", 8)
    rng = np.random.default_rng(3)
    centre = int(rng.integers(1 << 62))
    values = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (120, 2))}
    values |= {int(v) for v in rng.integers(1 << 62, size=50)}
    prints = {v: v for v in values}
    links = simhash_groups.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == groups(prints, 3)


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(7, 7), (None, 3), (200, 100)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}
    assert connected_components(chain.limit(0)).count() == 0


def plain_removal(rows, window=50):
    first, result = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), doc_id) < doc_id:
                gone[i:i + window] = True
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        result.append((doc_id, len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("sample", [0.01, 1.0])  # with all documents sampled, common windows count as frequent
def test_repeated_passages_match_all_windows(documents, monkeypatch, sample):
    monkeypatch.setattr(repeated_passages, "SAMPLE", sample)
    shared, exact, short = passage(1, 80), passage(2, 50), passage(3, 49)
    rows = [(i, " ".join(passage(100 + i, i) + part + passage(200 + i, 30)))
            for i, part in enumerate([shared, exact, short] * 12)]
    rows += [(100, rows[5][1]), (101, None), (102, ""), (103, " ".join(["the"] * 300)), (104, " ".join(["the"] * 90)),
             (105, "\n".join(shared[10:65]))]
    found = repeated_passages.remove_repeated_passages(documents(rows)).drop("kept_text").collect()
    assert sorted(map(tuple, found)) == plain_removal(rows)


def test_benchmark_passages(spark, documents):
    items = [(1, " ".join(passage(1, 40))), (2, " ".join(passage(2, 15))), (3, "too short"), (4, None)]
    edited = passage(1, 40)
    edited[20] = "other"  # five of 36 shingles change: similarity 31 / 41
    end = passage(1, 40)
    end[-1] = "other"  # one shingle changes: similarity 35 / 37
    rows = [(1, " ".join(passage(9, 500) + passage(1, 40) + passage(8, 20)).upper()), (2, " ".join(edited)),
            (3, " ".join(end)), (4, None), (5, ""), (6, " ".join(passage(2, 15) + passage(1, 40))),
            (7, " ".join(passage(7, 900))), (8, " ".join(passage(1, 40)[:-1])), (9, " ".join(passage(1, 40)[4:-3])),
            (10, " ".join(passage(1, 40)[:32]))]  # 35, 29 and 28 of 36 shingles
    table = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages.find_benchmark_passages(documents(rows), table).collect()
    places = {(r.doc_id, r.item_id): (r.first_word, r.n_words, round(r.similarity, 6)) for r in found}
    assert places == {(1, 1): (500, 40, 1.0), (3, 1): (0, 40, round(35 / 37, 6)), (6, 1): (15, 40, 1.0),
                      (6, 2): (0, 15, 1.0), (8, 1): (0, 39, round(35 / 36, 6)), (9, 1): (0, 33, round(29 / 36, 6))}


@pytest.mark.parametrize("operator", [
    simhash_groups.group_by_simhash, simhash_groups.keep_one_per_group, repeated_passages.remove_repeated_passages])
def test_empty_table(documents, operator):
    assert operator(documents([(1, "a")]).limit(0)).count() == 0


def plain_similarity(a, b):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_benchmark_passages_match_all_windows(spark, documents):
    rng = random.Random(5)
    items = [(i, passage(i, rng.randint(5, 60))) for i in range(25)] + [(30, passage(1, 30) + passage(2, 30)), (31, ["again"] * 40)]
    items += [(32, items[3][1]), (33, [*items[4][1][:-1], "end"])]  # a copy and a near copy
    rows = []
    for i in range(120):
        words = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["other"]])
        rows.append((i, passage(1000 + i, rng.choice([0, 0, 25])) + words + passage(2000 + i, rng.choice([0, 30]))))
    expected = {}
    for (doc_id, text), (item_id, item) in itertools.product(rows, items):
        starts = range(max(1, len(text) - len(item) + 1))
        best = max(plain_similarity(text[s:s + len(item)], item) for s in starts)
        if best >= 0.8:
            expected[doc_id, item_id] = round(best, 6)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = benchmark_passages.find_benchmark_passages(documents([(i, " ".join(w)) for i, w in rows]), table).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == expected and len(expected) > 60
    assert benchmark_passages.find_benchmark_passages(documents([(1, "a")]), table.limit(0)).count() == 0

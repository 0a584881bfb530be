"""Manifest digests, proofs and verdicts against a plain tree over small rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pricetide.llm import merkle_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, digest string, tree int, found string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, proofs):
    """The root over ``nodes``, each a digest with the leaves below; adds siblings to their proofs."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for key in below:
                    proofs[key].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1:]]))
        nodes = [(h(*(d for d, _ in run)), [k for _, below in run for k in below]) for run in runs]
    return nodes[0]


def plain_proofs(rows, found):
    proofs = {i: [] for i in range(len(rows))}
    subroots, own = [], {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        members = [i for i, r in enumerate(rows) if r[1] == source]
        members.sort(key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
        subroots.append(climb([(leaf(rows[i]), [i]) for i in members], proofs))
        own |= {i: subroots[-1][0] for i in members}
    root, result = climb(subroots, proofs)[0], []
    for i, row in enumerate(rows):
        folded = leaf((*row[:4], found(row[4])))
        for before, after in proofs[i]:
            folded = h(*before, folded, *after)
        siblings = "".join(d for before, after in proofs[i] for d in before + after)
        result.append((row[0], leaf(row), own[i], root, siblings, folded, folded == root))
    return result


def lower_every_third(text):
    return text.lower() if text and len(text) % 3 == 0 else text


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [16], [17], [300, 1, 40, 16], [1] * 20 + [5, 257]])
def test_proofs_match_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "DOCUMENTS_A_COPY", 7)  # many copies of the upper nodes
    sources = [None, "", "ä", "b", *(f"s{i}" for i in range(20))]
    rows = [(i * 7 % 1000 + 1000 * s, sources[s], [None, "en"][i % 2], i or None, [None, "", "Text É\n" * i][min(i, 2)])
            for s, n in enumerate(sizes) for i in range(n)]
    if len(rows) > 100:
        rows += [rows[3], (None, "b", None, None, None), (7, "b", None, 1, "x"), (7, "b", None, 2, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], COLUMNS)
    changed = F.when(F.length("text") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle_manifest.prove_documents(docs, changed).select(
        "doc_id", "leaf", "subroot", "root", F.lower(F.hex("siblings")), "folded_root", "verified").collect()
    order = lambda row: (str(row[0]), *row[1:])
    assert sorted(map(tuple, found), key=order) == sorted(plain_proofs(rows, lower_every_third), key=order)


def test_untouched_documents_and_an_empty_table(documents):
    docs = documents([(i, f"text {i}", "ab"[i % 2]) for i in range(40)]).selectExpr("*", "'en' as lang", "1 as n_chars")
    assert merkle_manifest.prove_documents(docs).where("verified").count() == 40
    assert merkle_manifest.prove_documents(docs.limit(0)).count() == 0

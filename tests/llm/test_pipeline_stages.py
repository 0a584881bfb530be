"""Each pipeline stage on a small made-up corpus with known survivors."""

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))
import corpus_pipeline

GOOD, BAD = [f"good{i}" for i in range(60)], [f"bad{i}" for i in range(60)]
KEY = "9a0364b9e99bb480dd25e1f0284c8555a1b2c3d4"  # made up for this test


def text(seed, words=GOOD, n=80):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    items = [(1, text(999, n=30)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")


def test_every_stage_keeps_what_it_should(spark, folder):
    odd = [(900, None, None), (901, "", "a"), (902, text(5), "a"), (902, text(5), "a")]
    stages = dict(corpus_pipeline.STAGES)
    docs = corpus(spark, [(i, text(i, GOOD if i % 4 else BAD), "ab"[i % 2]) for i in range(400)] + odd)
    kept = stages["quality"](spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not any(i % 4 == 0 for i in ids if i < 400) and sum(i < 400 for i in ids) >= 290

    long = text(7, n=2000).split()
    docs = corpus(spark, [(i, text(i), "a") for i in range(20)] + odd + [
        (30 + i, " ".join([*long[:i], "new", *long[i + 1:]]), "b") for i in range(5)])
    kept = stages["near duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(20), 30, 900]

    docs = corpus(spark, [(i, text(i), "a") for i in range(20)] + odd + [(50, f"{text(50)} {text(999, n=30)} end", "b")])
    kept = stages["benchmark decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(20), 900, 901, 902, 902]

    docs = corpus(spark, [(i, text(i), "a") for i in range(20)] + odd + [(60, f'x token = "{KEY}" y', "b"), (61, f"commit {KEY[::-1]}", "b")])
    kept = stages["secrets"](spark, docs, folder)
    assert kept.columns == docs.columns
    before, after = ({r.doc_id: r.text for r in d.collect()} for d in (docs, kept))
    assert after == before | {60: 'x token = "[secret]" y'} and kept.count() == docs.count()

    docs = corpus(spark, [(i, text(i), "ab"[i % 2]) for i in range(20)] + odd)
    mix = stages["source mixing"](spark, docs, folder).collect()
    words = {s: sum(r.n_words for r in mix if r.source == s) for s in "ab"}
    assert {r.doc_id for r in mix} <= {*range(20), 902} and sum(words.values()) == 22 * 80
    assert abs(words["a"] - 22 * 80 / 3) <= 1


def test_stages_of_an_empty_corpus(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, [(1, "a", "a")]).limit(0), folder).count() == 0

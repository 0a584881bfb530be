"""From raw documents to a training mix: one stage after another, each on what the last kept.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and returns a
DataFrame; all but the last return the columns of ``docs``. :func:`run` writes every
stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.benchmark_passages import find_benchmark_passages
from pricetide.llm.quality_resampling import keep_drawn
from pricetide.llm.secret_scan import mask_secrets
from pricetide.llm.simhash_groups import keep_one_per_group
from pricetide.llm.source_mixing import mix_sources
from pricetide.llm.storage import stored, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the importance sample draws."""
    return keep_drawn(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each SimHash group."""
    return keep_one_per_group(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark")).select("digest").distinct()
    return docs.join(found, F.md5(docs["text"]) == found["digest"], "left_anti")


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; the documents stay."""
    return mask_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often and how far the training mix takes each document, by slot of the schedule."""
    sizes, mix = mix_sources(docs)
    return mix.join(sizes.select("row_id", "doc_id", "source", "size"), "row_id").drop("row_id")


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secrets", secrets),
    ("source mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of ``documents`` after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs

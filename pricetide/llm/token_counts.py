"""Token counts of documents without tokenising them one by one.

A tokenizer that never joins text across blanks gives each blank-delimited word the
same tokens wherever it stands. So each distinct word is tokenised once, and a
document's count is the sum over its word frequencies.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table
from pricetide.llm.words import split_words

# The counts of at most this many most frequent words travel to every task; rarer ones are joined.
COMMON_WORDS = 300_000
# Words counted together before their counts leave a task.
COUNTED_AT_ONCE = 1_000_000


@lru_cache(maxsize=1)
def _tokenizer(file_name: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(SparkFiles.get(file_name))


def _word_totals(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def flush() -> pd.DataFrame:
        found = pd.DataFrame({"word": [w.decode("utf-8") for w in counts], "n": list(counts.values())})
        counts.clear()
        return found

    for part in parts:
        for text in part["text"]:
            counts.update(split_words(text))
            if len(counts) > COUNTED_AT_ONCE:
                yield flush()
    if counts:
        yield flush()


def _count_pieces(parts: Iterator[pd.DataFrame], file_name: str) -> Iterator[pd.DataFrame]:
    tokenizer = _tokenizer(file_name)
    for part in parts:
        encoded = tokenizer.encode_batch_fast(part["word"].tolist(), add_special_tokens=False)
        yield part.assign(pieces=[len(e.ids) for e in encoded])


def _sum_common(parts: Iterator[pd.DataFrame], common) -> Iterator[pd.DataFrame]:
    """Sums what the common words give; lists the other words with their frequencies."""
    pieces = common.value
    for part in parts:
        rows = []
        for doc_id, text in zip(part["doc_id"], part["text"]):
            words = split_words(text)
            found = list(map(pieces.get, words))
            rare = Counter(w.decode("utf-8") for w, n in zip(words, found) if n is None)
            rows.append((doc_id, len(text.encode("utf-8")) if text else 0, sum(filter(None, found)),
                         list(rare), list(rare.values())))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "known", "words", "times"]).astype({"doc_id": "Int64"})


def _most_frequent(pieces: DataFrame) -> DataFrame:
    """The words at least as frequent as some number that at most ``COMMON_WORDS`` reach."""
    step = F.floor(F.log2("n") * 8)
    least, so_far = float("inf"), 0
    for row in sorted(pieces.groupBy(step.alias("step")).count().collect(), reverse=True):
        so_far += row["count"]
        if so_far > COMMON_WORDS:
            break
        least = row["step"]
    return pieces.where(step >= least)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Tokens of each whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver, whose pre-tokenizer
    must split at blanks and drop them. No begin or end tokens are added, and special
    strings inside a text count as the library treats them by default. Null and empty
    texts have 0 bytes and 0 tokens. One row comes out per row of ``docs``, repeated rows
    and null ids included.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    totals = docs.select("text").mapInPandas(_word_totals, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))
    pieces = stored(totals.mapInPandas(partial(_count_pieces, file_name=name), "word string, n long, pieces int"),
                    "word-pieces")
    most = _most_frequent(pieces).select("word", "pieces").toPandas()
    common = spark.sparkContext.broadcast({w.encode("utf-8"): int(n) for w, n in zip(most["word"], most["pieces"])})
    summed = docs.select("doc_id", "text").mapInPandas(
        partial(_sum_common, common=common),
        "doc_id long, n_bytes long, known long, words array<string>, times array<int>")
    summed = stored(summed.withColumn("row_id", F.monotonically_increasing_id()), "token-counts")

    rare = summed.select("row_id", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
    rest = rare.join(pieces.select("word", "pieces"), "word").groupBy("row_id").agg(
        F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    tokens = F.col("known") + F.coalesce("rest", F.lit(0))
    return summed.drop("words", "times").join(rest, "row_id", "left").select(
        "doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 49k word-level BPE vocabulary, and which exceed 2048.

    ``tokenizer_dir`` defaults to the folder that the environment names in TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))

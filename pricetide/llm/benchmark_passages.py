"""Benchmark items that stand in documents, whole or slightly changed.

A text that is similar enough to an item holds most of its word shingles, so it holds at
least one of the rarest few. Around these, windows as long as the item, or whole texts that
are shorter, get a SimHash fingerprint. Fingerprints within the radius agree in at least one
of radius + 1 blocks; pairs without a common block fall out. The exact similarity of the
weighted shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table
from pricetide.llm.words import let, words_of

SHINGLE = 5
SIMILARITY = 0.8
# Texts of similarity 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 20
# The fingerprint counts in 16 bits; items with more shingles are compared without one.
MOST_SHINGLES = (1 << 15) - 1
# More shingles of benchmark text than this are joined by a shuffle instead of a broadcast.
BROADCAST_SHINGLES = 1_000_000
# Texts with shared shingles are marked in this many slots, whose broadcast stays below 30 MB.
SLOTS = 1 << 20


def shingle_hashes(words: Column) -> Column:
    """Hashes of the five-word shingles of an array; empty if there are fewer words."""
    return let(words, lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))).otherwise(F.array().cast("array<bigint>")))


def _hashed(df: DataFrame) -> DataFrame:
    """Adds the ``hashes`` of the lower-case text's shingles."""
    return df.withColumn("hashes", shingle_hashes(words_of(F.lower("text"))))


def simhash(hashes: Column) -> Column:
    """Bit i is set if more than half of the hashes, repeats included, have it.

    Sixteen sums count four bits each, in lanes of 16 bits; ``MOST_SHINGLES`` hashes fit.
    """
    zero = F.lit(0).cast("long")
    lane = F.lit(0x0001000100010001)

    def lanes(shift: Column) -> Column:
        return F.aggregate(hashes, zero, lambda total, h: total + F.call_function(
            "shiftrightunsigned", h, shift).bitwiseAND(lane))

    def bits(total: Column, shift: Column) -> Column:
        set_bits = zero
        for part in range(4):
            ones = F.shiftrightunsigned(total, 16 * part).bitwiseAND(F.lit(0xFFFF))
            set_bits = set_bits.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.lit(1 << 16 * part)).otherwise(zero))
        return F.call_function("shiftleft", set_bits, shift)

    totals = F.transform(F.sequence(F.lit(0), F.lit(15)), lanes)
    return F.aggregate(F.transform(totals, bits), zero, lambda a, b: a.bitwiseOR(b))


def _touched(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """``texts`` with their ``seeds``. Most texts have none and fall out by their slot, before
    the join has to shuffle them."""
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS)).alias("slot")
    marked = F.broadcast(seeds.select(slot).distinct())
    return texts.select("*", slot).join(marked, "slot", "left_semi").drop("slot").join(seeds, "digest")


def _blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` blocks of nearly equal length, each in its place."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
                     + F.lit(number << 32) for number, (low, high) in enumerate(zip(edges, edges[1:]))))


def rarest_shingles(items: DataFrame) -> DataFrame:
    """``item_no, n_words, hash``: as many shingles of each item as no similar text can all lack.

    A text of similarity 0.8 lacks at most a fifth of an item's shingles. Those that the fewest
    items have bring the fewest chance meetings.
    """
    single = items.select("item_no", "n_words", F.size("hashes").alias("n"), F.explode(F.array_distinct("hashes")).alias("hash"))
    frequency = single.groupBy("hash").agg(F.count("*").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item_no").orderBy("items", "hash"))
    return single.join(frequency, "hash").withColumn("rank", rank).where(
        F.col("rank") <= F.floor(F.col("n") * (1 - SIMILARITY) + 1e-9) + 1).select("item_no", "n_words", "hash")


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller over the sum of the larger number of times each shingle occurs."""
    def times(array: str, x: Column) -> Column:
        return F.size(F.filter(array, lambda y: y == x))

    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda s, x: s + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where ``docs`` hold an item of ``items`` (``item_id, text``) to a similarity of 0.8 or more.

    Returns ``doc_id, digest`` (MD5 of the text), ``item_id, first_word, n_words`` and
    ``similarity`` of the item's best window in the text, one row per document and item.
    A window is as long as the item, or the whole text if that is shorter.
    Case is ignored. Null texts hold nothing; items of fewer than five words are too
    short to be told from ordinary text and match nothing. Repeated rows count once,
    repeated items each under their own id.
    """
    items = stored(_hashed(items.select("item_id", "text")).where(F.size("hashes") > 0).select(
        F.monotonically_increasing_id().alias("item_no"), "item_id", (F.size("hashes") + SHINGLE - 1).alias("n_words"),
        "hashes", simhash(F.col("hashes")).alias("item_print")), "benchmark-items")
    small = (items.agg(F.sum(F.size("hashes"))).first()[0] or 0) <= BROADCAST_SHINGLES
    wanted = stored(rarest_shingles(items), "benchmark-shingles").groupBy("hash").agg(
        F.collect_set(F.struct("item_no", "n_words")).alias("items"))

    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    texts = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    # The outer explode keeps the optimizer from hashing every text a second time for a filter.
    shingles = _hashed(texts).select("digest", F.posexplode_outer("hashes").alias("place", "hash"))
    seeds = stored(shingles.join(sized(wanted), "hash").select(
        "digest", "place", F.inline("items")).groupBy("digest").agg(
        F.collect_set(F.struct("item_no", "n_words", "place")).alias("seeds")), "benchmark-seeds")

    # All windows of an item's length that cover a shared shingle and lie within the text. A
    # shorter text is one window itself, unless it has too few shingles to be similar enough.
    def around(seed: Column, size: Column) -> Column:
        whole = (size < seed["n_words"]) & ((size - SHINGLE + 1) / (seed["n_words"] - SHINGLE + 1) >= SIMILARITY)
        first = F.when(whole, 0).otherwise(F.greatest(F.lit(0), seed["place"] - seed["n_words"] + SHINGLE))
        last = F.when(whole, 0).otherwise(F.least(seed["place"], size - seed["n_words"]))
        return F.when(first <= last, F.transform(F.sequence(first, F.greatest(first, last)), lambda start: F.struct(
            start.alias("first_word"), seed["n_words"].alias("n_words"), seed["item_no"].alias("item_no")))).otherwise(
            F.array().cast("array<struct<first_word:int,n_words:int,item_no:bigint>>"))

    def cut(hashes: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform(
            "seeds", lambda seed: around(seed, F.size(hashes) + SHINGLE - 1))))
        return F.transform(starts, lambda w: F.struct(
            w["first_word"].alias("first_word"), w["item_no"].alias("item_no"),
            F.slice(hashes, w["first_word"] + 1, w["n_words"] - SHINGLE + 1).alias("window")))

    touched = _hashed(_touched(texts, seeds))
    windows = touched.select("doc_id", "digest", F.explode_outer(let(F.col("hashes"), cut)).alias("w")).select(
        "doc_id", "digest", "w.*").where("first_word is not null")
    windows = stored(windows.withColumn("print", simhash(F.col("window"))), "benchmark-windows")

    pairs = windows.join(sized(items.drop("n_words")), "item_no")
    # The cheap tests come first.
    near = F.arrays_overlap(_blocks("print", RADIUS), _blocks("item_print", RADIUS)) & (
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    similarity = F.when(near | (F.size("hashes") > MOST_SHINGLES), weighted_similarity("window", "hashes"))
    return (pairs.withColumn("similarity", similarity).where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "digest", "item_id").agg(F.max(F.struct(
                "similarity", (-F.col("first_word")).alias("place"),
                (F.size("window") + SHINGLE - 1).alias("n_words"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.n_words",
                    "best.similarity", "digest"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the place."""
    return find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))

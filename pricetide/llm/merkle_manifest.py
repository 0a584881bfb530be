"""A Merkle manifest of a document table, and proofs that single documents belong to it.

Every document is a leaf. The leaves of a source form a tree whose nodes each hash up to
16 digests of the level below; the sources' own roots form one more tree. All levels are
stored as node rows that name their parent. A recursive query then climbs from the leaves
to the root, collects the siblings on the way and folds each document's digest, as found
now, into the root it would give.

The documents below one lowest node share their way up, so they climb as one row. Nodes
high in a tree lie on the way of very many rows; they are copied in proportion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored

FANOUT = 16
DIGEST_BYTES = 32
# The tree over the sources' roots; the sources' own trees count from 0.
TOP = -1
# A node is copied once per so many documents below it.
DOCUMENTS_A_COPY = 4096
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB_SQL = f"""
WITH RECURSIVE climb (way, parent, lane, slot, siblings, subroot, folded) AS (
  SELECT way, parent, lane, slot, siblings, subroot, folded FROM {{lowest}}
  UNION ALL
  SELECT c.way, n.parent, pmod(xxhash64(c.way), n.parent_copies), n.slot,
         concat(c.siblings, substring(n.members, 1, {DIGEST_BYTES} * c.slot),
                substring(n.members, {DIGEST_BYTES} * (c.slot + 1) + 1)),
         coalesce(c.subroot, n.subroot),
         transform(c.folded, digest -> unhex(sha2(lower(hex(concat(
           substring(n.members, 1, {DIGEST_BYTES} * c.slot), digest,
           substring(n.members, {DIGEST_BYTES} * (c.slot + 1) + 1)))), 256)))
  FROM climb c JOIN {{nodes}} n ON n.node = c.parent AND n.lane = c.lane
)
SELECT way, siblings, subroot, folded FROM climb WHERE parent IS NULL
"""


def document_digest(text: Column | str = "text") -> Column:
    """SHA-256 over ``doc_id, source, lang, n_chars`` and ``text``, as 32 bytes.

    Each value counts as its length in bytes, a colon and itself, and as ``-`` if null, so
    no two different rows hash the same input.
    """
    def entry(value: Column | str) -> Column:
        written = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(entry, ("doc_id", "source", "lang", "n_chars", text))), 256))


def _hash(digests: Column) -> Column:
    """The digest of digests that lie end to end; they are hashed as lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _others(members: Column, slot: Column) -> tuple[Column, Column]:
    """What lies before and after the digest at ``slot`` of ``members``."""
    at = slot * DIGEST_BYTES
    return F.substring(members, F.lit(1), at), F.substring(members, at + DIGEST_BYTES + 1, F.octet_length(members))


def _numbered(df: DataFrame, order: list[str], job: str) -> DataFrame:
    """``df`` with the row's ``number`` from 0 in ``order``, and the ``part`` it was sorted in.

    Rows are sorted in ranges. Only the number of rows of each range is summed in one place.
    """
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), job)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.min("row").alias("first_row"), F.count("*").alias("rows")).select(
        "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_row")).alias("shift"))
    return ranged.join(F.broadcast(parts), "part").withColumn("number", F.col("row") + F.col("shift")).drop(
        "row", "shift")


def _leaves(docs: DataFrame, found: Column | str) -> tuple[DataFrame, int]:
    """Level 0: each document's digest with its ``tree``, its ``place`` there and the tree's
    ``size``; and the number of trees."""
    # A null source sorts first and needs a key that is not null.
    origin = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    hashed = stored(docs.select("doc_id", origin.alias("origin"), document_digest().alias("digest"),
                                document_digest(found).alias("found")), "manifest-digests")
    leaves = _numbered(hashed, ["origin", "doc_id", "digest"], "manifest-leaves")
    pieces = stored(leaves.groupBy("part", "origin").agg(F.min("number").alias("first"), F.count("*").alias("n")),
                    "manifest-sources")
    sources = _numbered(pieces.groupBy("origin").agg(F.min("first").alias("first"), F.sum("n").alias("size")),
                        ["origin"], "manifest-sources").select("origin", "first", "size", F.col("number").alias("tree"))
    # Joined by part as well, so that the documents of a large source do not meet in one task.
    placed = pieces.select("part", "origin").join(sources, "origin")
    leaves = leaves.join(placed, ["part", "origin"]).select(
        "doc_id", "digest", "found", "tree", (F.col("number") - F.col("first")).alias("place"), "size")
    return leaves, sources.count()


def _linked(level: DataFrame, sources: int) -> DataFrame:
    """Adds ``parent``, null at the root, and the ``slot`` among the parent's members."""
    inner, top = F.col("size") > 1, F.col("tree") == TOP
    up = F.concat_ws("/", "tree", F.col("level") + 1, F.floor(F.col("place") / FANOUT))
    over = F.when(~top & F.lit(sources > 1), F.concat_ws("/", F.lit(TOP), F.lit(1), F.floor(F.col("tree") / FANOUT)))
    return level.withColumns({
        "parent": F.when(inner, up).otherwise(over),
        "slot": F.pmod(F.when(inner, F.col("place")).otherwise(F.col("tree")), F.lit(FANOUT)).cast("int")})


def _levels_above(level: DataFrame) -> list[DataFrame]:
    """The nodes over ``level``, one table per level, up to each tree's single root.

    A level has ``tree, level, place, size, digest, documents``. One above it adds ``members``.
    """
    levels, largest = [], level.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        members = F.sort_array(F.collect_list(F.struct(F.pmod("place", F.lit(FANOUT)).alias("slot"), "digest")))
        runs = level.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.first("level").alias("level"), F.first("size").alias("size"), F.sum("documents").alias("documents"),
            F.unhex(F.array_join(F.transform(members, lambda m: F.hex(m["digest"])), "")).alias("members"))
        level = stored(runs.select(
            "tree", (F.col("level") + 1).alias("level"), "place", F.ceil(F.col("size") / FANOUT).alias("size"),
            _hash(F.col("members")).alias("digest"), "documents", "members"), "manifest-nodes")
        levels.append(level)
        largest = -(-largest // FANOUT)
    return levels


def prove_documents(docs: DataFrame, found: Column | str = "text") -> DataFrame:
    """Builds the manifest of ``docs`` and checks every document against its root.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are not read.
    ``found`` is the text as it reads now, by default the registered one itself.

    Returns ``doc_id, source_no`` (from 0), ``leaf, subroot`` (the source's root), ``root,
    siblings`` (all digests that the proof needs, from the leaf up), ``folded_root`` (the root
    that the found text gives) and ``verified``. ``siblings`` is binary, the others are hex text.

    A null source comes first, a null ``doc_id`` before the others of its source. Rows that
    share a ``doc_id`` are ordered by digest, and each gets its own leaf. A table of one
    document has that leaf as its root; an empty table gives no rows.
    """
    leaves, sources = _leaves(docs, found)
    leaves = leaves.withColumns({"level": F.lit(0), "documents": F.lit(1).cast("long")})
    base = ["tree", "level", "place", "size", "digest", "documents"]
    own = _levels_above(leaves.select(*base))
    subroots = reduce(DataFrame.union, [level.where("size = 1").select(*base) for level in [leaves, *own]])
    subroots = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                               F.lit(sources).cast("long").alias("size"), "digest", "documents")
    over = _levels_above(stored(subroots, "manifest-subroots"))
    last = (over or own or [leaves])[-1].select("digest").first()
    root = F.lower(F.hex(F.lit(bytes(last[0]) if last else None).cast("binary")))

    leaves = _linked(leaves, sources).select("doc_id", "tree", "digest", "found", "parent", "slot")
    if not own and not over:  # at most one document
        ways = leaves.select("*", F.lit(None).cast("binary").alias("subroot"), F.lit(b"").alias("siblings"),
                             F.col("found").alias("folded"))
    else:
        ways = _climbed(leaves, [_linked(level, sources) for level in own + over])
    folded = F.lower(F.hex("folded"))
    return ways.select(
        "doc_id", F.col("tree").alias("source_no"), F.lower(F.hex("digest")).alias("leaf"),
        F.lower(F.hex(F.coalesce("subroot", "digest"))).alias("subroot"), root.alias("root"), "siblings",
        folded.alias("folded_root"), (folded == root).alias("verified"))


def _climbed(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with the ``siblings``, ``subroot`` and ``folded`` root of their way up."""
    spark = leaves.sparkSession
    subroot = F.when((F.col("size") == 1) & (F.col("tree") != TOP), F.col("digest"))
    nodes = reduce(DataFrame.union, levels).select(
        F.concat_ws("/", "tree", "level", "place").alias("node"), "parent", "slot", "members", subroot.alias("subroot"),
        F.ceil(F.col("documents") / DOCUMENTS_A_COPY).alias("copies"))
    above = nodes.select(F.col("node").alias("parent"), F.col("copies").alias("parent_copies"))
    nodes = stored(nodes.join(above, "parent", "left").withColumn(
        "parent_copies", F.coalesce("parent_copies", F.lit(1).cast("long"))), "manifest-nodes")

    # The first step up is each document's own; from there on those below one node go together.
    def first_step(document: Column) -> Column:
        before, after = _others(F.col("members"), document["own_slot"])
        return F.struct(document["doc_id"].alias("doc_id"), document["tree"].alias("tree"),
                        document["digest"].alias("digest"), F.concat(before, after).alias("siblings"),
                        _hash(F.concat(before, document["found"], after)).alias("folded"))

    below = leaves.groupBy(F.col("parent").alias("node")).agg(F.collect_list(F.struct(
        "doc_id", "tree", "digest", "found", F.col("slot").alias("own_slot"))).alias("below"))
    lowest = stored(below.join(nodes, "node").select(
        F.col("node").alias("way"), "parent", "parent_copies", "slot", "subroot",
        F.transform("below", first_step).alias("documents")), "manifest-ways")
    start = lowest.select(
        "way", "parent", F.pmod(F.xxhash64("way"), "parent_copies").alias("lane"), "slot", F.lit(b"").alias("siblings"), "subroot",
        F.col("documents.folded").alias("folded"))
    copied = nodes.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))

    # The limit on rows is for queries that may never end; this one ends at the root.
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(CLIMB_SQL, lowest=start, nodes=copied), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    ways = lowest.select("way", "documents").join(climbed, "way").select(
        F.col("siblings").alias("shared"), "subroot", F.inline(F.arrays_zip("documents", F.col("folded").alias("end"))))
    return ways.select("documents.doc_id", "documents.tree", "documents.digest", "subroot",
                       F.concat("documents.siblings", "shared").alias("siblings"), F.col("end").alias("folded"))

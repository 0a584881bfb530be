"""Finding credentials in text, with a random forest against false positives.

Long values with digits are candidates, and any value that a credential name announces. What
a pattern alone cannot tell, how a value is built and which words stand next to it often
can: a random forest learns that from labelled findings. A commit hash is as random as a
key, and a passphrase reads like words; the context decides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.secret_examples import example_texts
from pricetide.llm.storage import stored, table
from pricetide.llm.words import let, words_of

SHORTEST = 12
# Words that announce a credential, and formats that providers publish for theirs.
CREDENTIAL_NAMES = "pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|auth|bearer|credential"
# The end of a text that announces the next value: such a name, then a sign of assignment.
ANNOUNCED = rf"(?i)({CREDENTIAL_NAMES})s?([_.-]\w*)?[\"'`)\]\s]*([=:>]+|\bis)[\"'`(\[{{\s]*$|\bbearer\s+$"
# Names whose values may look random but are public.
IDENTIFIER_NAMES = ("commit|revision|rev|sha-?[0-9]*|md5|crc|hash|digest|checksum|fingerprint|etag|uuid|guid|id|trace|build|"
                    "version|tree|blob")
IDENTIFIER = rf"(^|[^a-z])({IDENTIFIER_NAMES})s?[^a-z0-9]*$"
# Commands that take a password right after -p.
PASSWORD_OPTION = r"(^|[\s/])(mysql\w*|mariadb\S*|sshpass|-u|-u\S+|--user\S*)(\s|$)"
# What separates the values of a word. The signs of the second kind may also stand in a
# value; they end it only where a quote or another name follows.
BETWEEN = r"=:\"'`()<>{}\[\]\s"
NEXT_NAME = r"[,;&?|](?=[\"'`]|[\w.$-]+[\"'`]?[=:])"
PIECE = f"((?:{NEXT_NAME}|[{BETWEEN}])*(?:(?!{NEXT_NAME})[^{BETWEEN}])+)"
KNOWN_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,}|xox[abpr]-[A-Za-z0-9-]{10,})$"
# Values that are something else: numbers, addresses, dates and mail addresses.
HARMLESS = r"^[0-9.,:/+()-]+$|^[^@]+@[\w-]+(\.[\w-]+)+$|^(www\.|https?)|\.(com|org|net|html?)\b"
# At most so many findings of each label fit the forest.
FINDINGS = 10_000
# A word belongs to the dictionary if one document in so many has it, and so many at least.
# Longer ones may be several words run together, as in a passphrase.
DOCUMENTS_A_WORD = 10_000
LEAST_DOCUMENTS = 5
LONGEST_WORD = 15
FEATURES = ["length", "digits", "capitals", "kinds", "turns", "variety", "dictionary", "path", "named", "assigned",
            "introduced", "identifier"]


def candidates(docs: DataFrame) -> DataFrame:
    """Values that may be a secret, with the columns ``doc_id, digest, word_no, value_no, value,
    name, before, after, announced``.

    ``digest`` is that of the text. A word like ``name=value&name=value`` has several values,
    numbered by ``value_no``; ``name`` is what stands before the value in the word.
    """

    def places(words: Column) -> Column:
        def found(named: Column) -> Column:
            return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (
                (F.length(F.get(words, i)) >= SHORTEST) & F.get(words, i).rlike("[0-9]"))
                | F.get(named, i) | F.coalesce(F.get(named, i - 1), F.lit(False))
                | F.coalesce(F.get(named, i - 2), F.lit(False)) | F.get(words, i).rlike("://|^-p.{6}"))

        named = let(F.transform(words, lambda w: w.rlike(f"(?i){CREDENTIAL_NAMES}")), found)
        return F.transform(F.when(F.size(words) > 0, named), lambda i: F.struct(
            i.alias("word_no"), F.get(words, i).alias("word"),
            F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).alias("before"),
            F.get(words, i + 1).alias("after")))

    # The outer explode keeps the optimizer from splitting every text a second time for a filter.
    words = docs.select("doc_id", F.md5("text").alias("digest"), F.explode_outer(
        let(words_of(F.col("text")), places)).alias("found")).select("doc_id", "digest", "found.*")
    # In name:value@host of an address, the value is a password.
    named = F.regexp_replace("word", "(://[^/@:]*):([^/@]+)@", "$1 password:$2 ")
    # So is what some commands take after -p.
    named = F.when(F.col("before").rlike(PASSWORD_OPTION), F.regexp_replace(
        named, "^-p(?=.*[0-9A-Z])(.{6,})$", "-p password:$1")).otherwise(named)

    def values(pieces: Column) -> Column:
        def bare(piece: Column) -> Column:
            return F.regexp_replace(piece, f"^[{BETWEEN},;&?|]+", "")

        return F.transform(pieces, lambda piece, i: F.struct(
            i.alias("value_no"), F.regexp_replace(bare(piece), "[^A-Za-z0-9]+$", "").alias("value"),
            F.coalesce(bare(F.get(pieces, i - 1)), F.lit("")).alias("name"),
            F.regexp_extract(piece, f"^[{BETWEEN},;&?|]*", 0).alias("link")))

    found = words.select("doc_id", "digest", "word_no", "before", "after", F.explode_outer(
        let(F.regexp_extract_all(named, F.lit(PIECE), F.lit(1)), values)).alias("v"))
    announced = F.concat(F.when(F.col("v.name") == "", F.concat("before", F.lit(" "))).otherwise(""),
                         "v.name", "v.link").rlike(ANNOUNCED)
    return found.select("doc_id", "digest", "word_no", "v.value_no", "v.value", "v.name", "before", "after",
                        announced.alias("announced")).where(
        (F.col("value") != "") & (F.col("announced") | (F.length("value") >= SHORTEST) & F.col("value").rlike("[0-9]")))


def frequent_words(docs: DataFrame) -> DataFrame:
    """The usual lower-case words of ``docs``: at least one in ``DOCUMENTS_A_WORD`` has them."""
    words = docs.select(F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word"))
    words = words.select(F.regexp_replace("word", "[^a-z]", "").alias("word")).where(
        F.length("word").between(3, LONGEST_WORD))
    enough = max(LEAST_DOCUMENTS, docs.count() / DOCUMENTS_A_WORD)
    return words.groupBy("word").count().where(F.col("count") >= enough).select("word")


def with_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds the forest's features to :func:`candidates`; ``dictionary`` lists known words."""
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{pattern}]", "")) / length

    def shape(text: Column) -> Column:
        for kind, letter in (("0-9", "0"), ("A-Z", "A"), ("a-z", "a")):
            text = F.regexp_replace(text, f"[{kind}]+", letter)
        return text

    # Stored, the texts are searched once, and a number per row keeps copies of a text apart.
    found = stored(found.withColumn("row_no", F.monotonically_increasing_id()), "secret-values")
    parts = found.select("row_no", length.alias("length"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower(value), F.lit("([a-z]{3,})"), F.lit(1)))).alias("word"))
    covered = (parts.join(dictionary, "word").groupBy("row_no")
               .agg((F.sum(F.length("word")) / F.max("length")).alias("dictionary")))
    context = F.trim(F.lower(F.concat_ws(" ", "before", "name")))
    return found.join(covered, "row_no", "left").drop("row_no").withColumns({
        "dictionary": F.coalesce("dictionary", F.lit(0.0)),
        "length": length.cast("double"),
        "digits": share("0-9"),
        "capitals": share("A-Z"),
        "kinds": F.length(F.array_join(F.array_distinct(F.split(shape(value), "")), "")).cast("double"),
        "turns": F.length(shape(value)) / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "path": (length - F.length(F.translate(value, "/.@\\~", ""))) / length,
        "named": context.rlike(CREDENTIAL_NAMES).cast("double"),
        "assigned": (context.rlike("[=:]$") | (F.col("name") != "")).cast("double"),
        "introduced": F.col("announced").cast("double"),
        "identifier": context.rlike(IDENTIFIER).cast("double"),
    })


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Labels the findings that need no judgement; the others keep a null ``label``.

    1: a published credential format, or a random-looking value assigned to a credential
    name, or letters and digits that such a name announces. 0: numbers, web and mail
    addresses, words of the dictionary, and what is named as an identifier.
    """
    mixed = F.col("announced") & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    random = (F.col("turns") > 0.3) & (F.col("dictionary") < 0.3)
    # People build passwords from words, so the dictionary clears no mixed value.
    harmless = (F.col("value").rlike(HARMLESS) | (F.col("identifier") == 1) | ((F.col("dictionary") > 0.6) & ~mixed))
    secret = mixed | (random & (F.col("named") == 1) & (F.col("assigned") == 1))
    return found.withColumn("label", F.when(F.col("value").rlike(KNOWN_FORMATS), 1.0).when(harmless, 0.0).when(secret, 1.0))


def example_findings(spark: SparkSession) -> DataFrame:
    """The candidates in made-up texts, labelled as the texts are."""
    texts = stored(example_texts(spark), "secret-examples")
    values = candidates(texts)
    # Of a secret's text only the announced value is one, not the address beside it.
    return values.join(F.broadcast(texts.select("doc_id", F.col("label").alias("text_label"))), "doc_id").withColumn(
        "label", F.col("text_label")).where((F.col("label") == 0) | F.col("announced") | F.col("before").rlike("secret$")).drop(
        "text_label")


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict.

    Returns ``doc_id, digest`` (MD5 of the text), ``word_no`` (from 0), ``value``,
    ``probability`` and ``is_secret``. ``findings`` are reviewed ones: the columns of
    :func:`candidates` and a ``label`` of 1 or 0. Without them the forest learns from the
    candidates that :func:`labelled_by_format` can label. Either way the examples of
    :func:`example_findings` come on top, and the forest judges all candidates.

    Null and empty texts have no candidates. Repeated rows give repeated findings.
    """
    dictionary = stored(frequent_words(docs), "secret-dictionary")
    found = stored(with_features(candidates(docs), dictionary), "secret-candidates")
    known = labelled_by_format(found) if findings is None else with_features(findings, dictionary)
    known = known.where("label is not null").select("label", *FEATURES, F.xxhash64("value").alias("order"))
    halves = [known.where(F.col("label") == label).orderBy("order").limit(FINDINGS) for label in (0.0, 1.0)]
    examples = with_features(example_findings(docs.sparkSession), dictionary).select("label", *FEATURES, F.lit(0).alias("order"))
    training = stored(halves[0].union(halves[1]).union(examples), "secret-findings")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=10, seed=5)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(training)
    judged = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "digest", "word_no", "value", "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret that :func:`scan_secrets` finds in ``text`` replaced by ``mask``.

    Long values with digits are masked wherever the text has them. Others could be ordinary
    words elsewhere and are masked only in the word where they were found. All rows and
    columns stay; ``n_chars``, if there, follows the text.
    """
    unmistakable = (F.length("value") >= SHORTEST) & F.col("value").rlike("[0-9]")
    entry = F.struct(F.length("value").alias("length"), "value", "word_no")
    found = scan_secrets(docs).where("is_secret").groupBy("digest").agg(
        F.collect_set(F.when(unmistakable, entry)).alias("values"),
        F.collect_set(F.when(~unmistakable, entry)).alias("placed"))
    joined = docs.alias("d").join(found.alias("f"), F.md5(F.col("d.text")) == F.col("f.digest"), "left")
    literal_mask = F.lit(mask.replace("\\", "\\\\").replace("$", "\\$"))

    def mask_once(word: Column, v: Column) -> Column:
        quoted = F.replace(v["value"], F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        return F.regexp_replace(word, F.concat(
            F.lit("(?:(?<![A-Za-z0-9])|(?<=\\s-p))\\Q"), quoted, F.lit("\\E(?![A-Za-z0-9])")), literal_mask)

    # Each word with the blanks before it, so that joining them gives the text again.
    words = F.regexp_extract_all("d.text", F.lit(r"([ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+)"), F.lit(1))
    placed = F.when(F.size("f.placed") == 0, F.col("d.text")).otherwise(F.array_join(F.transform(
        words, lambda word, i: F.aggregate(F.filter(
            F.sort_array("f.placed", asc=False), lambda v: v["word_no"] == i), word, mask_once)), ""))
    masked = F.when(F.col("f.digest").isNull(), F.col("d.text")).otherwise(F.aggregate(
        F.sort_array("f.values", asc=False), placed, lambda text, v: F.replace(text, v["value"], F.lit(mask))))
    changed = {"text": masked}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("f.digest").isNull(), F.col("d.n_chars")).otherwise(
            F.length(masked).cast(docs.schema["n_chars"].dataType))
    return joined.select(*(changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate credential in the documents and whether it is one; values are masked."""
    found = scan_secrets(table(spark, tables_dir, "documents"))
    shown = F.concat(F.substring("value", 1, 4), F.lit("..."))
    return found.select("doc_id", "is_secret", "probability", "word_no", F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), shown.alias("starts_with"))

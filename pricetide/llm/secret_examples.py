"""Made-up labelled findings that every secret scan can learn from.

A corpus may hold no commit hash, or no passphrase, and then says nothing about them. The
examples put random values into sentences, configuration and commands, so that the forest
sees random-looking values that are harmless and secrets that look like words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each sentence is filled so many times.
COPIES = 60
WORDS = ("summer orange bridge window silver market planet coffee garden winter dragon yellow letter "
         "ticket forest castle rocket pepper monkey shadow").split()
# Values stand in braces: digest and short (hex), uuid, key (letters and digits), strong and
# weak (passwords), phrase (several words run together), word, number.
SECRETS = [
    "then set password={strong} and restart", "password = {phrase}", "db_password: {weak}", "the password is {strong}",
    "passwd={phrase} user=root", "api_key: \"{key}\"", "API_KEY={digest}", "token = \"{digest}\" and more",
    "{\"secret\":\"{key}\",\"region\":\"eu\"}", "curl -H \"Authorization: Bearer {digest}\" https://a.example/x",
    "Authorization: Bearer {key}", "mysql -u root -p{strong} shop", "mysqldump -u app -p{weak} shop",
    "https://a.example/x?token={key}&state=1", "export SECRET_KEY={uuid}", "login with secret {short}{short}{short}",
]
HARMLESS = [
    "commit {digest}", "fixed in commit {digest} by us", "sha1: {digest}", "sha256={digest}{short}", "etag: \"{digest}\"",
    "checksum {digest} ok", "\"md5\":\"{digest}\"", "token_id: {uuid}", "uuid={uuid}", "request id {uuid} failed",
    "\"key_id\": \"{uuid}\"", "secret_id={uuid}", "revision {short}{short} of", "build-id: {digest}", "trace {uuid} and",
    "the file {digest}.json is new", "see {digest} here", "and {uuid} there", "password: {word}", "the password is {word}",
    "token is {word}", "bearer {word}", "max_tokens={number}", "call {number}{number} now", "author={word}", "auth: {word}",
    "path /usr/lib/{word}/{word}-{number}.so.1 is", "mail {word}.{number}@mail.example.com", "see www.{word}{number}.example.com",
]


def example_texts(spark: SparkSession) -> DataFrame:
    """``doc_id, text, label``: the sentences with values that a hash of their number gives."""
    sentences = spark.createDataFrame(
        [(text, label) for texts, label in ((SECRETS, 1.0), (HARMLESS, 0.0)) for text in texts], "sentence string, label double")
    numbered = sentences.select("*", F.explode(F.sequence(F.lit(1), F.lit(COPIES))).alias("copy"))
    random = F.sha2(F.concat_ws("/", "sentence", "copy"), 256)

    def word(at: int) -> Column:
        place = F.conv(F.substring("random", at, 4), 16, 10).cast("int") % len(WORDS)
        return F.get(F.array(*map(F.lit, WORDS)), place)

    letters = F.regexp_replace(F.base64(F.unhex("random")), "[^A-Za-z0-9]", "")
    number = F.conv(F.substring("random", 9, 6), 16, 10)
    values = {
        "digest": F.substring("random", 1, 40),
        "short": F.substring("random", 41, 12),
        "uuid": F.regexp_replace(F.substring("random", 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
        "key": F.substring(letters, 1, 32),
        "strong": F.concat(F.initcap(word(1)), F.lit("@"), F.substring(number, 1, 4), F.lit("!"), F.substring(letters, 1, 3)),
        "weak": F.concat(word(1), F.substring(number, 1, 4)),
        "phrase": F.concat(word(1), word(5), word(9), word(13)),
        "word": word(1),
        "number": number,
    }
    text = F.col("sentence")
    for name, value in values.items():
        text = F.replace(text, F.lit("{" + name + "}"), value)
    filled = numbered.withColumn("random", random).select("label", text.alias("text"))
    return filled.select(F.monotonically_increasing_id().alias("doc_id"), "text", "label")

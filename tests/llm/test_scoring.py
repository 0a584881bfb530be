"""Quality, language, token counts, secrets, mixing and archives on small made-up rows."""

import base64
import gzip
import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetide.llm import (
    language_id,
    quality_resampling,
    quality_rules,
    secret_scan,
    source_mixing,
    token_counts,
    warc_archive,
)

ODD = [(1001, None), (1002, ""), (1003, " \n "), (1004, "word"), (1004, "word")]


def sentence(seed, words, n=80):
    return " ".join(random.Random(seed).choices(words, k=n))


def test_quality_sample_keeps_what_reads_like_good_text(spark, documents):
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    docs = documents([(i, sentence(i, good if i % 4 else bad)) for i in range(400)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    scores = quality_resampling.resample_by_quality(docs, labels)
    kept = {r.doc_id for r in scores.where("drawn.kept").collect()}
    drawn = quality_resampling.keep_drawn(docs.withColumn("drawn", F.lit(1)), labels)
    assert {r.doc_id for r in drawn.collect()} == kept and drawn.columns == [*docs.columns, "drawn"]
    assert scores.count() == 405 and not any(i % 4 == 0 for i in kept if i < 400)
    assert sum(i < 400 for i in kept) >= 290
    assert quality_resampling.resample_by_quality(docs, labels.limit(0)).where("drawn.kept").count() == 405


def test_quality_sample_leaves_out_toxic_texts_of_any_length(spark, documents):
    # Made-up texts: every fifth reads like the others but for two toxic words.
    good = [f"good{i}" for i in range(50)]
    docs = documents([(i, sentence(i, good, 30 + i % 7 * 300) + (" Toxic1, toxic2!" if i % 5 == 0 else "")) for i in range(400)])
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    scores = quality_resampling.resample_by_quality(docs, labels)
    kept = {r.doc_id for r in scores.where("drawn.kept").collect()}
    drawn = quality_resampling.keep_drawn(docs.withColumn("drawn", F.lit(1)), labels)
    assert {r.doc_id for r in drawn.collect()} == kept and drawn.columns == [*docs.columns, "drawn"]
    assert not any(i % 5 == 0 for i in kept) and sum(i >= 200 for i in kept) >= 150


def test_quality_sample_works_with_few_labels(spark, documents):
    # Made-up texts of very different lengths; good ones also have words of their own.
    def text(i):
        words = [f"good{j}" for j in range(60)] if i % 4 else [f"bad{j}" for j in range(60)]
        return " ".join(sentence(i, words, 20 + i % 9 ** 2 * 40).split() + [f"own{i}x{j}" for j in range(i % 50)])

    docs = documents([(i, text(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_resampling.resample_by_quality(docs, labels).where("drawn.kept").collect()}
    unseen = range(100, 600)
    assert sum(i in kept for i in unseen if i % 4) >= 0.95 * 375
    assert sum(i in kept for i in unseen if i % 4 == 0) <= 0.05 * 125


@pytest.mark.parametrize("k", [1, 7, 50, 99, 100])
def test_largest_threshold_is_exact(spark, k):
    values = sorted((random.Random(i).choice([1.0, i * 0.37, -i ** 3]) for i in range(100)), reverse=True)
    keys = spark.createDataFrame([(float(v),) for v in values], "key double")
    assert quality_resampling.largest_threshold(keys, k, bins=10) == values[k - 1]


def test_quality_measures_and_verdicts(documents):
    words = [f"plain{i}" for i in range(500)]
    marked = " ".join(w + "###" for w in sentence(1, words).split())
    rows = [(i, sentence(i, words)) for i in range(60)] + [(100 + i, marked.replace("plain", f"m{i}").upper()) for i in range(9)]
    rows += [(200, "a b c\na b c\n\n \nx y a b c#"), (201, " ".join(["same words again"] * 30)), *ODD]
    found = {r.doc_id: r for r in quality_rules.judge_quality(documents(rows)).collect()}
    one = found[200]
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (11, 12, 1, 1, 6)
    assert found[201].base_failed and found[1001].n_words == 0 and found[1001].base_failed
    assert all(found[i].kept for i in range(60)) and not any(found[100 + i].kept for i in range(9))


def test_token_counts_equal_the_library(documents, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_WORDS", 5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "Don't stop!! 123 été"), (2, "<|endoftext|>a<|startoftext|> b"), (3, "the the the\x85x " * 3000), *ODD]
    found = token_counts.count_tokens(documents(rows), path).collect()
    library = Tokenizer.from_file(path)
    counts = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(tuple, found)) == sorted((*c, c[2] > 2048) for c in counts)


def test_languages_by_words_and_spelling(documents):
    langs = {"aa": ["kala", "kalo", "taka"], "bb": ["mimi", "mine", "nini"]}
    rows = [(i, sentence(i, langs["aa" if i % 2 else "bb"], 9)) for i in range(40)]
    labelled = documents(rows).selectExpr("*", "if(doc_id % 2 = 1, 'aa', 'bb') as lang")
    model = language_id.fit_languages(labelled)
    asked = documents([(1, "kala taka"), (2, "MINIMI"), (3, "takalo"), (4, "12 !"), *ODD[:3]])
    found = {r.doc_id: r for r in language_id.identify_languages(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 1001, 1002, 1003)] == ["aa", "bb", "aa"] + ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())


def test_a_small_language_among_many_is_recognised(documents, monkeypatch):
    monkeypatch.setattr(language_id, "WORDS", 2_000)  # far fewer than the languages have in all
    monkeypatch.setattr(language_id, "SEQUENCES", 5_000)
    rng = random.Random(8)
    letters = [rng.sample("abcdefghijklmnopqrstuvwxyz", 9) for _ in range(50)]
    words = [["".join(rng.choices(own, k=rng.randint(3, 8))) for _ in range(300)] for own in letters]
    rows = [(i, sentence(i, words[i % 50 if i % 50 or i < 200 else 1], 60), f"l{i % 50 if i % 50 or i < 200 else 1:02}") for i in range(2500)]
    labelled = documents(rows).withColumnsRenamed({"source": "lang"}).withColumn("share", F.lit(1))
    model = language_id.fit_languages(labelled)
    asked = documents([(k, sentence(-k - 1, words[k], 40)) for k in range(50)] + [(90, "½"), (91, "²³ Ⅷ ①"), (92, "½ " + words[3][0])])
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()}
    assert found[0] == "l00" and sum(found[k] == f"l{k:02}" for k in range(50)) >= 49
    assert (found[90], found[91]) == ("und", "und") and found[92] != "und"


def test_secrets_are_found_and_masked(documents):
    # The credentials are random digits made up for this test.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]
    rows = [(i, f'some text token = "{key}" and more') for i, key in enumerate(keys)]
    rows += [(100 + i, f"call 55501234567{i:02} or mail someone{i}@mail.example.com") for i in range(30)] + ODD
    docs = documents(rows)
    found = secret_scan.scan_secrets(docs).where("is_secret").collect()
    assert {(r.doc_id, r.value) for r in found} == set(enumerate(keys))
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[3] == 'some text token = "[secret]" and more' and texts[100] == rows[30][1]
    assert secret_scan.scan_secrets(docs.where("doc_id >= 100")).where("is_secret").count() == 0


def test_every_value_of_a_word_can_be_a_secret(documents):
    # All credentials are made up for this test.
    keys = [hashlib.sha1(str(i).encode()).hexdigest()[:24] for i in range(40)]
    forms = ['set {"api_key":"%s","region":"eu"} here', "see https://a.example/x?token=%s&state=1 now",
             "at postgres://app:%s@db.host:5432/main\n", "token = '%s' and\tmore"]
    rows = [(i, forms[i % 4] % key) for i, key in enumerate(keys)]
    rows += [(100 + i, f"call 55501234567{i:02} or mail someone{i}@mail.example.com") for i in range(30)]
    short = ["  the hunter%d has\n password=hunter%d \n", 'a {"password":"hunter%d","user":"x"} b', "db_password: hunter%d"]
    rows += [(200 + i, short[i % 3].replace("%d", str(2000 + i))) for i in range(9)]
    rows += [(300, "token=xKqWvbzRtuPl end"), (301, "author=Smith has max_tokens=4096")]
    texts = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents(rows)).collect()}
    assert [texts[i] for i in range(40)] == [forms[i % 4] % "[secret]" for i in range(40)]
    assert all(texts[i] == text for i, text in rows if 100 <= i < 200 or i == 301)
    assert texts[200] == "  the hunter2000 has\n password=[secret] \n"
    assert texts[201] == 'a {"password":"[secret]","user":"x"} b' and texts[202] == "db_password: [secret]"
    assert texts[300] == "token=[secret] end"


def test_mix_meets_targets(documents):
    rows = [(i, "w " * (i % 50), "abcd"[i % 4] if i % 9 else None) for i in range(300)]
    rows += [(900, "w " * 20, "tiny"), (901, None, "none")]
    sizes, mix = source_mixing.mix_sources(documents(rows), block_words=16)
    size = {r.row_id: r for r in sizes.collect()}
    taken = Counter()
    for piece in mix.collect():
        taken[piece.row_id] += piece.n_words
        assert 0 <= piece.first_word < piece.first_word + piece.n_words <= size[piece.row_id].size
    assert len(size) == len(rows) and all(taken[i] <= 3 * r.size for i, r in size.items())
    by_source = {r.source: r for r in size.values()}
    assert by_source["tiny"].target == 60 and by_source["none"].target == 0
    assert sum(r.target for r in by_source.values()) == pytest.approx(sum(r.size for r in size.values()))
    for source, r in by_source.items():
        assert abs(sum(taken[i] for i, x in size.items() if x.source == source) - r.target) <= 1


def plain_targets(sizes):
    """Shares all words by weight, sets full sources aside and shares again what is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, open_sources, left = dict.fromkeys(order, 0.0), set(order), sum(sizes.values())
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    return targets


def test_targets_match_step_by_step_resharing(spark):
    rng = random.Random(6)
    for n in (1, 2, 7, 40):
        sizes = {s: int(10 ** rng.uniform(0, 5)) for s in [None, *(f"{rng.random()}" for _ in range(n - 1))]}
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_mixing.source_targets(rows).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_mix_of_many_sources(documents):
    rows = [(i, "w " * (5 + i % 9 + 5000 * (i == 7)), f"host{i % 3000}") for i in range(6000)]
    sizes, mix = source_mixing.mix_sources(documents(rows), block_words=8)
    taken = {r.source: r.n for r in mix.join(sizes, "row_id").groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    wanted = {r.source: r.target for r in sizes.select("source", "target").distinct().collect()}
    assert len(wanted) == 3000 and all(abs(taken[s] - t) <= 1 for s, t in wanted.items())
    assert mix.where("slot is not null").count() > 0.5 * mix.count()


def test_archives_round_trip(spark):
    rows = [(1, "http://www.b.org/x y", "<p>é</p>\r\n\r\n"), (2, "http://a.b.org/", "same"), (3, None, "same"),
            (4, "http://b.org/", None), (5, "not a url", ""), (6, "http://b.org/?q=1", "x" * 300_000), (7, "http://[", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = warc_archive.archive_pages(pages).collect()
    digests = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in rows}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == {
        (i, len((h or "").encode()), digests[i], {2: 3, 4: 5}.get(i)) for i, _, h in rows}
    assert {r.page_id for r in found if r.record_type == "revisit"} == {2, 4}
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    assert warc_archive.archive_pages(pages.limit(0)).count() == 0


def test_one_capture_is_read_from_its_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "RECORDS_PER_ARCHIVE", 4)
    monkeypatch.setattr(warc_archive, "CAPTURES_PER_RANGE", 2)
    html = {i: f"<p>{i} é</p>\r\n\r\n" * i for i in range(20)} | {20: "0123456789" * 1_800_000}
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    folder = tmp_path / "archives"
    warc_archive.write_archives(pages.coalesce(2), str(folder), "2020-01-01T00:00:00Z")
    captures = warc_archive.ordered_history(warc_archive.read_captures(spark, str(folder))).collect()
    assert [c.url_key for c in captures] == sorted(f"org,a)/{i}" for i in html)
    for capture in captures:
        with open(folder / capture.archive, "rb") as archive:
            archive.seek(capture.record_offset)
            (_, length, fields, _, payload), = warc_archive.read_records(archive.read(capture.record_length))
        assert (length, payload.decode()) == (capture.record_length, html[capture.page_id])
        assert fields["warc-target-uri"] == f"http://a.org/{capture.page_id}"
    for archive in folder.glob("part-*"):  # any gzip reader can unpack a whole archive
        assert 1 <= gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") <= 4


@pytest.mark.parametrize("sizes", [[], [0], [3], [5, 0, 2], [4, 4, 4, 4, 1]])
def test_loser_tree_merges_sorted_runs(sizes):
    rng = random.Random(1)
    runs = [sorted((rng.choice("abc"), "t", rng.randrange(9)) for _ in range(n)) for n in sizes]
    assert list(warc_archive.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_secrets_and_identifiers_are_told_apart(documents):
    # All values are made up for this test.
    def value(kind, i):
        digest = hashlib.sha256(f"{kind}{i}".encode()).hexdigest()
        return {"hex": digest[:40], "uuid": f"{digest[:8]}-{digest[8:12]}-4{digest[13:16]}-a{digest[17:20]}-{digest[20:32]}",
                "password": f"P@ssw0rd{digest[:4]}!x", "short": f"S3cr3t{digest[:3]}", "phrase": "correcthorsebatterystaple"}[kind]

    secrets = ["password=%s then", "password = %s", "curl -H 'Authorization: Bearer %s' x", "mysql -u root -p%s shop", "token = \"%s\" and"]
    kinds = ["password", "phrase", "hex", "short", "hex"]
    kept = [("commit %s", "hex"), ("token_id: %s", "uuid"), ("etag: \"%s\"", "hex"), ("sha256: %s", "hex"), ("see uuid %s here", "uuid")]
    rows = [(i * 10 + k, secrets[k] % value(kinds[k], i)) for i in range(12) for k in range(5)]
    rows += [(3000 + i * 10 + k, text % value(kind, i)) for i in range(12) for k, (text, kind) in enumerate(kept)]
    rows += [(2000, "the password is wrong"), (2001, "password: required"), (2002, "cp -parents /a/B1234567 /b"), *ODD]
    texts = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents(rows)).collect()}
    assert [texts[i] for i, _ in rows if i < 1000] == [secrets[i % 10] % "[secret]" for i, _ in rows if i < 1000]
    assert [texts[i] for i, _ in rows if i >= 1000] == [text for i, text in rows if i >= 1000]

"""Learned operators: held-out accuracy, and defined results where nothing can be learned."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import jobs, language, secrets, toxicity, urls
from touchline.llm.fixity import audit


def test_toxicity_on_held_out_documents(spark, sf001, sample):
    held = jobs.toxic_documents(spark, sf001).filter("held_out").join(sample(spark, "labels"), "doc_id")
    right, toxic_found, toxic = held.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic")).first()
    assert right >= 0.9 and toxic_found >= 0.6 * toxic


def test_toxicity_without_labels(spark, odd_docs, sample):
    model = toxicity.fit(odd_docs, sample(spark, "labels").limit(0))
    assert {r.score for r in toxicity.score_documents(odd_docs, model).collect()} == {0.0}


def test_whole_words_and_unspaced_text_are_read(spark):
    # Documents and labels made up for the test; "raping" and "笨蛋" stand for toxic words.
    rows = [(i, f"the raping of {i}" if i % 2 else f"a rapid walk {i}", i % 2) for i in range(200)]
    rows += [(i, "今天天气很好我们去公园" + ("笨蛋" if i % 2 else "散步"), i % 2) for i in range(200, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    found = spark.createDataFrame([(1, "a rapid walk"), (2, "the raping of"), (3, "我们去公园散步今天天气很好"), (4, "我们去公园今天天气很好笨蛋")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(found, model).collect()}
    assert max(scores[1], scores[3]) < min(scores[2], scores[4])
    assert toxicity.words_of("Ab คนที่ 日本語x 好") == ["ab", "คนท", "นที", "ที่", "日本", "本語", "x", "好"]


def test_segments_are_maximal():
    model = toxicity.Model({"bad": 1.0, "evil": 2.0}, 0.1, 0.01)
    words, found = model.segments("bad evil " + "fine " * 100 + "bad")
    assert words == 103 and [(a, b) for _, a, b in found] == [(0, 2), (102, 103)]


def test_language_on_held_out_documents(spark, sf001, sample):
    held = jobs.document_languages(spark, sf001).filter("held_out").join(sample(spark, "documents").select("doc_id", "lang"), "doc_id")
    assert held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95


def test_language_of_odd_texts(spark, odd_docs, sample):
    found = {r.doc_id: r for r in language.identify(odd_docs, sample(spark, "documents")).collect()}
    assert len(found) == odd_docs.count() and [found[i].lang_pred for i in (1, 4, 7)] == ["und"] * 3


def test_languages_are_learned_from_few_labels_among_many_copies(spark):
    # Texts made up for the test: most have no language, and one text fills a third of the rows.
    docs = spark.range(3000).selectExpr(
        "id as doc_id", """case when id % 3 = 0 then 'the same old text' when id % 300 = 1 then concat('wir gehen nach hause ', id)
        when id % 300 = 2 then concat('nous allons chez nous ', id) else concat('no language ', id) end as text""",
        "case when id % 3 = 0 then 'en' when id % 300 = 1 then 'de' when id % 300 = 2 then 'fr' end as lang")
    assert Counter(lang for _, lang in language._sample(docs, 15)) == {"en": 1, "de": 7, "fr": 7}
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, docs, fit_rows=15).collect()}
    assert (found[0], found[301], found[302]) == ("en", "de", "fr")


def test_language_of_very_long_texts():
    # Random characters from two overlapping alphabets, made up for the test.
    random = np.random.default_rng(1)
    text = lambda lang, size: "".join(map(chr, random.integers(0x4E00, 0x4E00 + 3000, size) + 1500 * lang))
    names, weights = language.fit([text(i % 2, 1000) for i in range(100)], [str(i % 2) for i in range(100)])
    found = language._rows([text(i % 2, 500_000) for i in range(4)]) @ weights
    assert [names[i] for i in found.argmax(axis=1)] == ["0", "1", "0", "1"]


def test_field_finds_what_patterns_miss(spark, sample):
    # The sample assigns secrets with spaces and quotes only; these passwords are made up for the test.
    more = spark.range(100).selectExpr("1000000 + id as doc_id", "concat('the den password=', substr(md5(string(id)), 1, 18), ' of and') as text")
    field = secrets.fit(sample(spark, "documents").select("doc_id", "text").unionByName(more))
    text = "the token = \"0123456789ABCdef0123\" of and password=abc123DEF456ghi789 the"  # made up for the test
    tagged = {t for t, tag in zip(secrets._TOKEN.findall(text), field.tag(secrets.shapes(text))) if tag}
    assert tagged == {"0123456789ABCdef0123", "abc123DEF456ghi789"}


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame([
        (1, "http://A.example.net/x?y"), (2, "https://example.net/en/1"), (3, None), (4, "no scheme"), (5, "http://x.org/fr/"),
        (6, "http://bad.example.com/en/"), (7, "http://good.example.com/en/"), (8, "http://example.net"),
    ], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.example.com", 1)] * 60 + [("good.example.com", 0)] * 200, "host string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, outcomes).collect()}
    assert got == {
        1: ("a.example.net", "/x", "net/", "block"), 2: ("example.net", "/en/1", "example.net/en/", "allow"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("x.org", "/fr/", "org/fr/", "allow"), 6: ("bad.example.com", "/en/", None, "block"),
        7: ("good.example.com", "/en/", None, "allow"), 8: ("example.net", "", None, "allow"),
    }


def test_new_hosts_inherit_from_domains_below_public_suffixes(spark):
    # Hosts made up for the test.
    outcomes = spark.createDataFrame(
        [(f"h{i % 9}.spam.co.uk", 1) for i in range(300)] + [(f"h{i % 9}.fine{i % 50}.co.uk", 0) for i in range(3000)], "host string, bad int")
    pages = spark.createDataFrame([(1, "http://new.spam.co.uk/"), (2, "http://new.fine1.co.uk/"), (3, "http://new.spam.co.uk:8080/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge(pages, outcomes).collect()} == {1: "block", 2: "allow", 3: "block"}


def test_audit_finds_the_damage(spark):
    rows = [(a, o * 40_000, f"record {a} {o}") for a in range(3) for o in range(50)]
    one = spark.createDataFrame(rows, "archive long, offset long, content string")
    other = one.filter("not (archive = 1 and offset = 80000)").withColumn(
        "content", F.when(F.expr("archive = 2 and offset = 1200000"), "damaged").otherwise(F.col("content")))
    found = {tuple(r) for r in audit(one, other).collect()}
    assert found == {(1, 80_000, "missing"), (2, 1_200_000, "changed")}
    assert audit(one, one).count() == 0


def test_audit_matches_brute_force_on_odd_records(spark):
    # Records made up for the test: several at one offset, NULL contents, and an empty replica.
    rows = [(i % 3, (i // 6) * 30_000, f"record {i}" if i % 7 else None) for i in range(300)]
    changed = [(a, o, "damaged" if i in (50, 51, 200) else c) for i, (a, o, c) in enumerate(rows) if i not in (7, 10, 120)] + [(5, 1, "new")]

    def by_place(records):
        found = {}
        for a, o, c in records:
            found.setdefault((a, o), []).append(c or "")
        return {k: sorted(v) for k, v in found.items()}

    frame = lambda records: spark.createDataFrame(records, "archive long, offset long, content string")
    for left, right in ((rows, changed), (rows, []), ([], changed), ([], [])):
        x, y = by_place(left), by_place(right)
        wanted = {(*k, "missing" if k not in y else "added" if k not in x else "changed") for k in x.keys() | y.keys() if x.get(k) != y.get(k)}
        found = [tuple(r) for r in audit(frame(left), frame(right)).collect()]
        assert len(found) == len(wanted) and set(found) == wanted

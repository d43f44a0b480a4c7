import hashlib

from pyspark.sql import functions as F

from wardcast.llm import spot_signatures as spots
from wardcast.llm import url_filter


def test_signatures_chain_the_words_after_a_common_word(spark):
    df = spark.createDataFrame([("At a rally to kick off the plan",)], "text string")
    # "At a" has no content word directly behind "At"; "off" ends one chain and begins none.
    want = df.select(*(F.hash(*map(F.lit, c)) for c in (("a", "rally", "kick"), ("to", "kick", "off")))).first()
    last = df.select(F.hash(F.lit("the"), F.lit("plan"), F.lit(None).cast("string"))).first()
    assert df.select(spots.signatures(F.col("text"))).first()[0] == sorted([*want, *last])


def test_every_text_but_an_empty_one_has_a_signature(odd_docs):
    for r in odd_docs.select("text", spots.signatures(F.col("text")).alias("s")).collect():
        assert bool(r.s) == bool(r.text) and r.s == sorted(set(r.s))


def test_likeness(spark):
    df = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([], [1]), ([1], list(range(100)))], "a array<int>, b array<int>")
    assert [r[0] for r in df.select(spots.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0, 0.0]


def test_edits_take_the_next_document(odd_docs, no_docs):
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    got = {r.doc_id: r for r in spots.compare_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(text) // 2
        want = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert hashlib.sha256(got[i].edited.encode()).digest() == hashlib.sha256(want.encode()).digest(), i
        assert (got[i].near_next == 1.0) == (got[i].signatures == got[(i + 1) % len(texts)].signatures)
    assert got[0].signatures == got[1].signatures
    assert spots.compare_with_edits(odd_docs).count() == odd_docs.count()
    assert spots.compare_with_edits(no_docs).count() == 0


RULES = [("allow", "org/"), ("block", "bad.org/x/"), ("block", "bad.org/x/y1"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    urls = [
        ("http://WWW.Bad.org/x/1?q=http://z.com/de/", "www.bad.org", "/x/1", "bad.org/x/", "block"),
        ("http://notbad.org/x/1#a/b", "notbad.org", "/x/1", "org/", "allow"),
        ("ftp://a.com/de/x", "a.com", "/de/x", "com/de/", "block"), ("https://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
        ("https://a.org", "a.org", "", None, None), ("a.org/x", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("http://É.Org/Ä?x=1", "É.org", "/Ä", "org/", "allow"), ("https://q.net?x#y", "q.net", "", None, None),
    ]
    more = [(f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{'9' * 30 if i % 2 else 'a'}", None, None, None, None) for i in range(200)]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls + more)] + [(900, f"http://n.net/xx/{'9' * 30}", "x"), (901, "http://n.net/xx/a", "x")], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES, trees=3).collect()}
    assert len(got) == pages.count()
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert (got[900].verdict, got[901].verdict) == ("block", "allow")  # like the labelled ones


def test_no_labels_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert url_filter.judge_urls(pages, RULES).first().verdict == "allow"
    assert url_filter.judge_urls(pages, []).first().verdict == "allow"
    assert url_filter.judge_urls(pages.filter("page_id = 0"), RULES).count() == 0

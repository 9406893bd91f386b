"""Language, toxicity, secrets and mixing on small invented rows."""

import random
import re

from pyspark.sql import functions as F

from tamis.llm import language, mixing, secrets, toxicity


def test_language_of_held_out_texts(spark):
    rnd = random.Random(1)
    syllables = {"aa": ["ba", "do", "ki", "lu"], "bb": ["sche", "öt", "ung", "zei"]}  # two made-up languages

    def text(lang):
        return " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(30))

    rows = [(i, text(lang), lang) for i in range(40) for lang in syllables] + [(99, None, "aa"), (98, "x", None)]
    model = language.fit_language_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(model.predict(text(lang))[0] == lang for lang in syllables for _ in range(20))
    assert [model.predict(t) for t in (None, "", "12 !", "²½①")] == [("und", 0.0)] * 4


def test_many_languages_share_a_filter():
    rnd = random.Random(7)
    words = {f"l{k:02}": ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(40)] for k in range(70)}  # made-up languages
    model = language.LanguageFilter(sorted(words))
    for k, lang in enumerate(model.languages):
        model.add(k, language._grams(" ".join(words[lang])))
    assert all(model.predict(" ".join(rnd.choices(own, k=20)))[0] == lang for lang, own in words.items())


def test_toxicity_sees_through_disguise_and_spares_exceptions():
    rnd = random.Random(2)
    words = ["".join(rnd.choices("aeioulnrst", k=5)) for _ in range(200)]
    clean = [" ".join(rnd.choices(words, k=40)) + (" grobian garden" if i % 3 == 0 else "") for i in range(90)]
    toxic = [" ".join([*rnd.choices(words, k=30), "grobius", *rnd.choices(words, k=9), "grobium"]) for _ in range(60)]
    model = toxicity.fit_toxicity(clean + toxic, [0] * 90 + [1] * 60)
    found = model.automaton()
    score = lambda text: model.score(model.features(text, found))
    rest = " ".join(rnd.choices(words, k=30))
    assert score(f"{rest} gr0bius grоbium") > 0.7 > 0.3 > max(score(f"{rest} grobian garden"), score(rest), score(None), score(""))


def test_secret_formats_and_random_strings(spark):
    rnd = random.Random(3)
    key = lambda n: "".join(rnd.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n))
    # All keys and passwords here are made up for the test.
    texts = [f"some ordinary words about a long_identifier_name and é Password = '{key(30)}' end" for _ in range(60)]
    texts += ["the ordinary words go on about names and things " * 3] * 30 + [None, "", "token: password: abcdefghijklmnop"]
    extra = f"see é {key(32)} and internationalization_of_words token={key(12)} AKIA{'A1' * 8} {'0a' * 8}"
    docs = spark.createDataFrame(list(enumerate([*texts, extra])), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.scan_secrets(docs, secrets.train_random_strings(docs)).collect()}
    assert [s.kind for s in got[len(texts)].found] == ["random", "assign", "access", "hex"]
    assert all(extra[s.start : s.end].endswith(s.value) for s in got[len(texts)].found)
    for i, text in enumerate(texts):
        expected = [m.span() for m in re.finditer(r"Password = '\w+", text or "")]
        assert [(s.start, s.end) for s in got[i].found] == expected


def test_fixed_formats_equal_plain_patterns(spark):
    """Base spans of all kinds against Python's own search, on made-up texts with many matches side by side."""
    rnd = random.Random(6)
    parts = ["token=", "Api_Key: '", "secret ", "=", "passwd\"=\"", "AKIA", "A1" * 7, "B" * 13, "0a1b2c3d", "0" * 16, "xyz/+_.", " ", "é", "\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.choice([5, 40, 3000]))) for _ in range(60)] + [None, ""]
    patterns = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for r in secrets.scan_secrets(docs, [1.0] * 67 * 67).collect():
        expected = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(patterns.values())
                          for m in re.finditer(pattern, texts[r.doc_id] or "") if len(m[group]) >= least)
        assert [(s.start, s.rank, s.end) for s in r.base] == expected
        random_ones = [s for s in r.found if s.kind == "random"]
        candidates = [m.span() for m in re.finditer(secrets.CANDIDATE, texts[r.doc_id] or "")]
        assert [(s.start, s.end) for s in random_ones] == [c for c in candidates if all(c[1] <= a or b <= c[0] for a, _, b in expected)]


def test_mix_meets_targets(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 300)) if i % 9 else None, rnd.choice(["a", "b", "c", None]), 5) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = mixing.mix_sources(docs, block_words=10, shard_words=2000).toPandas()
    assert len(got) == 400 and (got["taken"] <= 2 * got["size"]).all()
    totals = got.merge(docs.select("doc_id", "source").toPandas()).groupby("source", dropna=False).agg(
        {"target": "first", "taken": "sum", "size": "sum", "source_size": "first"})
    assert (totals["size"] == totals["source_size"]).all() and abs(totals["target"].sum() / totals["size"].sum() - 1.5) < 1e-9
    assert ((totals["taken"] - totals["target"]).abs() < 100).all()
    mixed = mixing.mixed_documents(docs, block_words=10, shard_words=2000)
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in mixed.collect()) == got["taken"].sum()


def test_mixed_documents_are_whole(spark):
    rnd = random.Random(5)
    rows = [(i, f"d{i} " + "w " * rnd.randint(50, 400) + "end", f"s{i % 4}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"block_words": 10, "shard_words": 3000}
    texts, words = {i: t for i, t, _ in rows}, 0
    for r in mixing.mixed_documents(docs, **options).collect():
        assert r.text == texts[r.doc_id]
        words += len(r.text.split())
    cut = mixing.mix_sources(docs, **options, whole_documents=False).agg(F.sum("taken")).first()[0]
    assert abs(words - cut) <= 4 * 402


def test_rows_without_words_are_spread(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "if(id = 0, 'one text', null) AS text", "'a' AS source")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = mixing.mix_sources(docs, shard_words=20).withColumn("task", F.spark_partition_id()).toPandas()["task"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 400 and tasks.value_counts().max() < 200


def test_small_sources_keep_their_own_weights(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('w ', 100) AS text", "concat('host', id % 300) AS source")
    got = mixing.mix_sources(docs, whole_documents=False).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    totals = got.groupby("source").agg({"taken": "sum", "target": "first"})
    assert totals["target"].round().value_counts().to_dict() == {400: 100, 167: 100, 333: 100}
    assert (totals["taken"] - totals["target"]).abs().max() <= 1


def test_two_readings_of_a_document_lie_apart(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('d', id, repeat(' w', 50)) AS text", "concat('s', id % 3) AS source")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = mixing.mixed_documents(docs, block_words=10).select("doc_id", F.spark_partition_id().alias("task")).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    twice = rows.groupby("doc_id")["task"].agg(["size", "nunique"]).query("size == 2")
    assert len(twice) > 20 and (twice["nunique"] == 2).mean() > 0.7


def test_seats_go_to_highest_quotients(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 23.0}
    parties = spark.createDataFrame(list(votes.items()), "party string, votes double")
    for seats in (1, 3, 7, 20):
        order = sorted(((-v / (2 * k + 1), p) for p, v in votes.items() for k in range(seats)))[:seats]
        got = {r.party: r.quota for r in mixing.apportion(parties, "votes", seats, ["party"]).collect()}
        assert got == {p: sum(q == p for _, q in order) for p in votes}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mixing.mix_sources(docs).count() == 0
    assert language.identify_languages(docs, language.fit_language_filter(docs), ["doc_id"]).count() == 0
    assert secrets.scan_secrets(docs, secrets.train_random_strings(docs)).count() == 0

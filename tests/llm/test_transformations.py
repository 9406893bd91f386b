"""Fill-in-the-middle, whitening and license scans against plain versions on small invented rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tamis.llm import fill_in_middle, licenses, whitening

ODD_TEXTS = [None, "", " ", "a", "é", "日本語 テスト", "ab<P>cd", "x<S>", "word\n\tnext  Çela 12ab34", "@[`{ Zz", "long " * 5000, "a" * 5000, "\x00\x7f𝄞é"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, form string, n_words int")


def cut_by_pattern(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_those_of_a_pattern_and_restore(spark):
    rnd = random.Random(1)
    texts = ODD_TEXTS + ["".join(rnd.choices("abZ é日<PSM>\n1", k=rnd.randint(1, 60))) for _ in range(300)]
    done = fill_in_middle.fill_in_middle(frame(spark, texts))
    rows = done.select("*", fill_in_middle.restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert tuple(r)[1:6] == cut_by_pattern(r.doc_id, text) and r.restored == text


def vectors(spark, x, kind="bigint"):
    return spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], f"id long, vector array<{kind}>").repartition(5)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * [300, 100, 30, 10, 10, 5]).astype(int) + 1_000_000
    table = vectors(spark, x)
    model = whitening.fit_whitening(table, components=4)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9) and np.isclose(model.total_variance, values.sum())
    assert np.allclose(np.abs((model.directions * directions[:, ::-1][:, :4]).sum(axis=0)), 1)
    assert whitening.identity_error(table, model) < 1e-9
    for r in whitening.whiten(table, model, "id").collect():
        assert r.deviation == sum((400 * int(v) - int(s)) ** 2 for v, s in zip(x[r.id], x.sum(axis=0)))
        assert np.allclose(r.whitened, (x[r.id] - x.mean(axis=0)) @ model.directions / np.sqrt(model.variances))


def test_dependent_and_constant_dimensions_have_no_component(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 3))
    table = vectors(spark, np.column_stack([x, x[:, 0] + x[:, 1], np.full(50, 7.0)]), "double")
    model = whitening.fit_whitening(table)
    assert len(model.variances) == 3 and whitening.identity_error(table, model) < 1e-9
    assert len(whitening.fit_whitening(vectors(spark, np.full((4, 2), 5))).variances) == 0
    empty = spark.createDataFrame([], "id long, vector array<bigint>")
    model = whitening.fit_whitening(empty)
    assert model.n == 0 and whitening.identity_error(empty, model) == 0 and whitening.whiten(empty, model, "id").count() == 0


def test_vectors_with_gaps_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [float("-inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r.vec_id for r in whitening.finite_vectors(table).collect()] == [1]


def test_too_large_deviations_raise(spark):
    table = vectors(spark, np.array([[0], [1 << 33]]))
    with pytest.raises(Exception, match="exceeds 64 bits"):
        whitening.whiten(table, whitening.fit_whitening(table), "id").collect()


def findings(text):
    scanner = licenses.LicenseScanner(licenses.default_rules())
    return scanner.scan(text.encode())[1]


def test_plain_names_are_found_wherever_their_words_stand(spark):
    rnd = random.Random(4)
    words = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "é", "x-y", "…", "\n"]
    texts = ODD_TEXTS + [" ".join(rnd.choices(words, k=rnd.randint(1, 80))) for _ in range(200)] + ["mit license " * 3000]
    texts += ["The GNU General Public License, version 3 and the Apache-License 2.0"] * 2
    for r in licenses.scan_licenses(frame(spark, texts)).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = sorted((k, k + len(name.split())) for name in licenses.PLAIN_NAMES for k in range(len(own))
                        if own[k : k + len(name.split())] == name.split())
        assert r.n_words == len(own) and sorted((f.start, f.end) for f in r.findings if f.plain) == places


def test_stronger_findings_suppress_those_inside_them():
    text = "SPDX-License-Identifier: GPL-2.0-only. Licensed under the Apache License, Version 2.0, or CC BY-NC 4.0; no licence of Smith."
    assert [(f[2], f[3]) for f in findings(text) if f[5]] == [("gpl-2.0", "tag"), ("apache-2.0", "version"), ("cc-by-nc", "version")]
    assert findings("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files")[0][2:4] == ("mit", "sentence")
    assert findings("mitigate license, apaches licensed, gnu") == []


def test_every_rule_has_a_keyword_that_its_matches_hold():
    for rule in licenses.default_rules():
        literal = re.sub(r"[^a-z0-9]+", " ", rule.pattern.replace("licen[cs]e", "license").replace("free ?bsd", "freebsd"))
        assert set(rule.keywords) <= set(literal.split()), rule


def test_suppression_equals_comparing_all_pairs():
    rnd = random.Random(5)
    for _ in range(50):
        found = sorted({(s := rnd.randint(0, 20), -rnd.randint(s + 1, s + 9), rnd.randint(0, 4)) for _ in range(15)})
        expected = [any(b is not a and b[0] <= a[0] and b[1] <= a[1] and b[2] <= a[2] for b in found) for a in found]
        assert licenses.suppressed(found) == expected

"""Repeated lines, phrases and whitening against plain Python versions. All texts
and vectors are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revcycle.llm import lines, phrases, whitening

FOLD = str.maketrans(lines.UPPER, lines.LOWER)


def keys(text):
    return [line.translate(FOLD).strip(lines.WHITE) for line in (text or "").split("\n")]


def without_repeated_lines(docs, at_least=2):
    holders = defaultdict(set)
    for i, text in docs:
        for key in keys(text):
            holders[key].add((i is None, i or 0))
    result = []
    for i, text in docs:
        split = (text or "").split("\n")
        stay = [line for line, key in zip(split, keys(text)) if len(key) < 10 or len(holders[key]) < at_least or min(holders[key]) == (i is None, i or 0)]
        result.append((i, "\n".join(stay), len(split), len(split) - len(stay)))
    return sorted(result, key=repr)


def line_documents():
    notice, long = "All rights reserved.", "ééééééééé1"
    return [(5, f"first\n{notice}\nlast"), (2, f"{notice}\n{notice}\nother"), (9, f" \t{notice.upper()}\r\n\n\n"), (7, notice), (3, None), (4, ""), (11, "\n"),
            (6, long), (8, long.upper() + "\n" + long), (10, "short\nshort"), (12, "short"), (13, "\n".join([notice, "a", notice, "b", long] * 500)),
            (2, f"{notice}\n{notice}\nother"), (None, notice + "\nan unnamed line"), (None, "an unnamed line\n" + long), (14, "kept\x00 " + notice)]


@pytest.mark.parametrize("at_least", [2, 4])
def test_repeated_lines_stay_once(spark, at_least):
    docs = line_documents()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, line string, row long")
    found = lines.drop_repeated_lines(rows, min_documents=at_least)
    assert sorted(map(tuple, found.collect()), key=repr) == without_repeated_lines(docs, at_least)
    assert lines.drop_repeated_lines(rows.limit(0)).count() == 0


def test_repeated_lines_of_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    wanted = [(i, n, dropped, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, dropped in without_repeated_lines(docs)]
    assert sorted(map(tuple, lines.repeated_lines(spark, sf001).collect())) == sorted(wanted)


def best_phrases(docs, words, least, inside, limit):
    runs, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            found = re.findall("[^ \t]+", piece)
            total[lang] += len(found)
            runs.update((lang, *found[i:i + k]) for k in range(1, words + 1) for i in range(len(found) - k + 1))
    candidates = {g: a for g, a in runs.items() if len(g) > 2 and a >= least}
    covered = {sub for g, a in candidates.items() for size in range(3, len(g)) for i in range(1, len(g) - size + 2)
               if 100 * a >= inside * runs[sub := (g[0], *g[i:i + size - 1])]}
    ranked = defaultdict(list)
    for g, a in candidates.items():
        if g not in covered:
            parts = [(runs[g[:k + 1]], runs[(g[0], *g[k + 1:])]) for k in range(1, len(g) - 1)]
            score, _, left, right = min((10**6 * a * a // (p * q), k, p, q) for k, (p, q) in enumerate(parts))
            ranked[g[0]].append((-score, -a, " ".join(g[1:]).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for lang, found in ranked.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:limit]))


@pytest.mark.parametrize("words", [2, 3, 4])
def test_phrases_equal_plain_counts(spark, words):
    rng = random.Random(words)
    vocabulary = ["new", "york", "city", "of", "the", "É", "é", "a-b", "x"]
    docs = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "\n", "."]) for _ in range(rng.randrange(60)))) for _ in range(60)]
    docs += [("en", "In New York City, the\tlong notice that stands everywhere. new york")] * 12 + [("en", None), ("en", ""), (None, " ., "), ("de", "ein wort")]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, text string, phrase string, n long")
    found = phrases.phrases(rows, words=words, least=5, inside=50, limit=40).collect()
    assert sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found) == best_phrases(docs, words, 5, 50, 40)
    assert all(f" {r.phrase} " in f" {r.passage} " for r in found)
    assert words == 2 or any(r.passage == "long notice that stands everywhere" or "notice that stands everywhere" in r.passage for r in found)


def test_phrases_of_documents(spark, sf001):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = phrases.common_phrases(spark, sf001).drop("passage").collect()
    assert sorted(map(tuple, found)) == best_phrases(docs, 3, 10, 50, 2000)
    assert phrases.phrases(spark.read.parquet(f"{sf001}/documents.parquet").limit(0)).count() == 0


def test_counts_of_nodes_and_edges(spark):
    texts = ["one two three. four", None, "one two", "", "one two three"] * 3
    rows = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").coalesce(1)
    found = phrases.graph(rows, 3, 1).collect()
    assert sorted((r.node, r.next or "", r.n) for r in found) == [
        ("four", "", 3), ("one two", "", 9), ("one two", "three", 6), ("three", "", 6), ("two", "", 3), ("two three", "", 6)]


def test_each_part_counts_its_own_nodes():
    langs, texts = pa.array(["en", None, "en", "fr"]), pa.array(["one two three four. five six", "", "two three four two three four", "one two three"])

    def counted(*part) -> list[tuple]:
        return [tuple(r.values()) for r in phrases.count_edges(langs, texts, 3, *part).to_pylist()]

    parts = [counted(k, 3) for k in range(3)]
    assert all(parts) and sorted(map(str, sum(parts, []))) == sorted(map(str, counted()))
    nodes = [{node for _, node, _, _ in part} for part in parts]
    assert sum(map(len, nodes)) == len(set.union(*nodes))


def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(base)] + [(1000 + i, [0.5] * 6) for i in range(300)]
    return rows + [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, []), (2005, [1.0, 2.0]), (2006, [4e5] * 6), (2006, [4e5] * 6)]


def test_whitening_equals_numpy(spark):
    rows = spark.createDataFrame([(*r, 1) for r in vectors()], "vec_id long, embedding array<double>, x int")
    usable = whitening.usable_vectors(rows)
    kept = [(i, v) for i, v in vectors() if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in kept], dtype=object)
    n, s = len(x), x.sum(axis=0)
    centred = n * x - s
    v = np.array([[float(c) for c in row] for row in (centred.T @ centred)]) / n**3
    model = whitening.fit(usable, components=4)
    variances, directions = np.linalg.eigh(v)
    assert model.n == n and np.allclose(model.variances, variances[::-1][:4]) and np.isclose(model.total, np.trace(v))
    found = {r.id: r for r in whitening.whiten(usable, model).collect()}
    deviations = {i: int(d) for (i, _), d in zip(kept, (centred * centred).sum(axis=1))}
    assert {i: int(r.deviation) for i, r in found.items()} == deviations
    wanted = (centred.astype(float) / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([found[i].whitened for i, _ in kept])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-6)
    assert whitening.identity_error(whitening.whiten(usable, model)) < 1e-6


def test_directions_without_variance_are_left_out(spark):
    same = spark.createDataFrame([(i, [1.0, float(i % 2), 2.0]) for i in range(10)], "vec_id long, embedding array<double>")
    assert len(whitening.fit(whitening.usable_vectors(same)).variances) == 1
    constant = whitening.usable_vectors(same.withColumn("embedding", F.array(F.lit(1.0))))
    assert len(whitening.fit(constant).variances) == 0 and whitening.fit(constant.limit(0)) is None


def test_whitened_embeddings(spark, sf001):
    found = whitening.whitened_embeddings(spark, sf001).toPandas()
    assert (found.groupby("vec_id").size() == 32).all() and found.identity_error.max() < 1e-9
    assert set(found.component) == set(range(1, 33)) and (found.n == found.vec_id.nunique()).all()

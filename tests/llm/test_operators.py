"""Training-data operators against plain Python versions. All texts, addresses
and numbers are made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcycle.llm import bpe, curriculum, exact_dedup, fingerprint, identifiers, main_text, quality, repeats, shards, similar_sets
from revcycle.sources.tables import lake_root

SCHEMA = "doc_id long, text string, source string, row long, n long, root long"
WORDS = [f"w{i}" for i in range(300)]


def _texts() -> list:
    rng = random.Random(3)
    base = [rng.choice(WORDS) for _ in range(120)]
    edited = [base[:k] + ["new"] + base[k + 1:] for k in (3, 50, 110)]
    passage = " ".join(rng.choice(WORDS) for _ in range(40))
    return [None, "", " \n", "one", "One  ", " ".join(base), " ".join(base).upper(), *map(" ".join, edited),
            passage + " end", "start " + passage, "é" * 150, "ab" * 200, "x y " * 40] + [" ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(10)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, with columns that are named like the operators' own."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 1, 1) for i, t in enumerate(texts)], SCHEMA)


def _rows(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_exact_groups(docs, texts):
    keys = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    found = _rows(exact_dedup.duplicate_groups(docs, capacity=4))
    for i, k in enumerate(keys):
        same = [j for j, x in enumerate(keys) if x == k]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept, found[i].text_sha256) == (keep, len(same), i == keep, hashlib.sha256(k.encode()).hexdigest())
    assert exact_dedup.drop_duplicates(docs.union(docs)).count() == len(set(keys))


def test_similar_groups(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = _rows(similar_sets.similar_groups(docs, 4, 85))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root)]


def _kept(texts) -> list:
    seen, kept = set(), []
    for t in texts:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        kept.append(bytes(b for b, g in zip(raw, gone) if not g))
    return kept


def test_sets_that_meet_by_chance_are_not_compared(spark):
    rng = np.random.default_rng(5)
    one, other = (np.unique(rng.integers(0, 2**63 - 1, 500)) for _ in range(2))
    longer = np.unique(np.concatenate((one, rng.integers(0, 2**63 - 1, 60))))  # its sketch has twice the bits
    sets = [one, longer, other, one[:450], one[:60], one[:70]]
    rows = spark.createDataFrame([(i, len(s), similar_sets.sketch(s).tolist()) for i, s in enumerate(sets)], "row long, n long, sketch array<long>")
    pairs = rows.select(F.col("row").alias("a")).crossJoin(rows.select(F.col("row").alias("b"))).filter("a < b")
    assert {tuple(r) for r in similar_sets.close_pairs(pairs, rows, 80).collect()} == {(0, 1), (0, 3), (1, 3), (4, 5)}


def test_keys_of_sets_are_deleted_after_their_use(spark, docs):
    def kept() -> set:
        return {f for f in os.listdir(os.path.join(lake_root(spark).removeprefix("file:"), "revcycle")) if f.startswith("ngram-sets-")}

    similar_sets.similar_groups(docs.limit(0), 4, 85)  # the folder exists from here on
    before = kept()
    assert similar_sets.similar_groups(docs, 4, 85).count() == docs.count()
    assert kept() == before


def test_lists_hold_the_keys_that_sets_share(spark):
    sets = spark.createDataFrame([(1, 9, [5, 7, 8, -3]), (2, 8, [6, 7, -3]), (3, 7, [4]), (4, 1, [])], "row long, n long, keys array<long>")
    found = {(r.key, r.row, r.n, r.own, r.at, r.before) for r in similar_sets.inverted_lists(sets).collect()}
    assert found == {(7, 1, 9, 2, 1, 5), (7, 2, 8, 1, 1, 6), (-3, 1, 9, 2, 0, None), (-3, 2, 8, 1, 0, None)}


def test_repeated_passages(docs, texts):
    found = _rows(repeats.without_repeats(docs))
    assert [bytes(found[i].kept) for i in range(len(texts))] == _kept(texts)


def test_line_with_more_neighbours_than_a_shard_holds(spark, docs, texts):
    rng = random.Random(4)
    line = "this line stands in every document, between others"
    many = [f"{rng.choice(WORDS) * 20} {rng.randrange(40)} {line} {rng.randrange(40)} {rng.choice(WORDS) * 20}" for _ in range(300)]
    for rows, expected in ((spark.createDataFrame(list(enumerate(many)), "doc_id long, text string"), _kept(many)), (docs, _kept(texts))):
        found = _rows(repeats.without_repeats(rows, shard=150))
        assert [bytes(found[i].kept) for i in range(len(expected))] == expected
    assert _kept(many) != [t.encode() for t in many]


def test_shards_are_gapless_and_balanced(spark, docs):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.col("id").cast("string"), 9)).otherwise("copy").alias("text"))
    rows = shards.assign_shards(many, 8).groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d")).collect()
    assert len(rows) == 8 and all(r.last + 1 == r.n == r.d for r in rows)
    assert max(r.b for r in rows) < 1.02 * min(r.b for r in rows)
    assert shards.assign_shards(docs, 3).count() == docs.count()


def test_mix_comes_near_targets(spark, docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 5 == 0, "b").alias("source"), (F.col("id") % 50).alias("size"))
    for r in curriculum.mix(many).groupBy("source").agg(F.sum(F.col("size") * F.col("_copies")).alias("taken"), F.max("_target").alias("target"), F.max("_source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 50 and r.target <= 2 * r["size"]


def test_targets_and_order_equal_a_plain_calculation(spark):
    rows = [(i, ["a", "b", "c", None][i % 4] if i % 9 else "a", i % 50, "own", 7) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, _size string, position int")
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    weights, left, targets = dict(zip(sizes, (5, 2, 1, 5))), 1.5 * sum(sizes.values()), {}
    while len(targets) < len(sizes):  # sources that reach their bound drop out, and the rest is shared anew
        free = {s: left * w / sum(weights[o] for o in sizes if o not in targets) for s, w in weights.items() if s not in targets}
        full = {s: 2.0 * sizes[s] for s, t in free.items() if t > 2 * sizes[s]}
        targets |= full or free
        left -= sum(full.values())
    mixed = curriculum.mix(docs)
    assert {r.source: r.t for r in mixed.groupBy("source").agg(F.max("_target").alias("t")).collect()} == pytest.approx(targets)
    ordered = curriculum.training_order(docs, F.col("size"))
    assert ordered.columns == ["doc_id", "source", "size", "_size", "position"]
    path = f"{spark.sparkContext.getCheckpointDir()}/order"
    ordered.write.parquet(path)
    found = [(r.position, r.source, r.size) for f in sorted(os.listdir(path.removeprefix("file:"))) if f.startswith("part") for r in spark.read.parquet(f"{path}/{f}").collect()]
    assert found == sorted(found, key=lambda r: r[0]) and 0 < found[0][0] and found[-1][0] <= 1.01
    # A source's words are due as its weight, which moves from 1 - tilt to 1 + tilt, adds up.
    for source, tilt in zip(sizes, (-0.5, 0.0, 0.5, -0.5)):
        early = sum(size for moment, s, size in found if s == source and moment < 0.5)
        assert early / targets[source] == pytest.approx(0.5 - tilt / 4, abs=0.02)


def test_tokens_round_trip(docs, texts):
    path = bpe.tokenizer_path()
    whole = bpe.load(path)
    found = _rows(bpe.decode(bpe.encode(docs, path, piece=32), path))
    assert _rows(bpe.encode(docs, path, piece=32, decoded=True)) == found
    for i, t in enumerate(texts):
        ids = whole.encode(t or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == whole.decode(ids, skip_special_tokens=False)


def test_unsplit_text_is_joined_exactly():
    whole, rng = bpe.load(bpe.tokenizer_path()), random.Random(5)
    for k in range(200):
        text = "".join(rng.choice(("abcdeth", "'sdl!", "aé日🎉")[k % 3]) for _ in range(400))
        assert bpe.encode_unsplit(whole, text, 32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_fingerprints_add_up(spark):
    rows = spark.createDataFrame([("One, two. Three.\n",), ("Three.\nOne, two. ",), ("Other words, here.",), (None,), ("",)], "text string")
    prints = [r[0] for r in rows.select(fingerprint.fingerprint(F.col("text"))).collect()]
    assert prints[0] != prints[2] and prints[3] == prints[4] and prints[3][0] == 0
    signs = fingerprint.signs(fingerprint.fingerprint(F.col("text")))
    assert all(r[0] == 1.0 for r in rows.select(fingerprint.likeness(signs, signs)).collect())


def test_fingerprints_of_long_texts(spark):
    def passages(first, n=50_000):
        return "".join(f"passage {i}." for i in range(first, first + n))

    rows = spark.createDataFrame([(passages(0), passages(25_000), passages(50_000))], "a string, half string, other string")
    prints = rows.select(*[fingerprint.fingerprint(F.col(c)).alias(c) for c in rows.columns]).checkpoint()
    a, half, other = (fingerprint.signs(F.col(c)) for c in prints.columns)
    found = prints.select(fingerprint.likeness(a, half), fingerprint.likeness(a, other), prints.a[0]).first()
    assert 0.3 < found[0] < 0.7 and found[1] < 0.25 and found[2] == 50_000


def test_identifiers():
    for text, spans in {
        "mail a.b@c.org, now": ["a.b@c.org"], "ip 1.2.3.4 or 1.2.3.999": ["1.2.3.4"],
        "jo (at) host dot org": ["jo (at) host dot org"], "plus one two three four five six seven eight": ["plus one two three four five six seven eight"], "": [],
        "at one nine two dot one six eight dot zero dot one now": ["one nine two dot one six eight dot zero dot one"],
        "10 (dot) one-two [dot] 3.Four": ["10 (dot) one-two [dot] 3.Four"], "one dot nine nine nine dot one dot two": []}.items():
        assert [text[s:e] for _, s, e in identifiers.find_spans(text)[1]] == spans
    assert identifiers.find_spans(None) == ([], [])


def test_long_runs_of_spelled_digits_take_linear_time():
    begun = time.process_time()
    for text in ("one " * 250_000, "one-" * 250_000, "1 dot " * 160_000, "one dot two dot " * 60_000):
        identifiers.find_spans(text)
    assert time.process_time() - begun < 60


def test_plain_identifiers_equal_their_patterns(spark, sf001, data_dir):
    """Whole tables against the plain patterns, with the checks written out."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = [int(d) for d in re.findall("[0-9]", text)]
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")), "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    for folder in (sf001, f"{data_dir}/odd"):
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
            text = (r.text or "")[:50_000]
            assert identifiers.plain_spans(text) == [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m.group())]


def test_main_text():
    page = "<body><nav><a>Home</a></nav><article><h1>A &amp; b</h1><p>Long text of this\n page.<p>More.</article><footer>end</footer>"
    assert main_text.main_text(page) == "A & b Long text of this page. More."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_parts_of_an_article_stay_whatever_their_names():
    prose = "This sentence is part of the article and tells something. " * 3
    for part in ('<div class="related-works">', '<div id="social-history">', '<section id="comments-on-law">', '<div class="notice-of-appeal big">'):
        assert main_text.main_text(f"<article><p>{prose}</p>{part}<p>{prose}</p></div></article>") == f"{prose}{prose}".strip()
    links = "".join(f"<li><a href=/{s}>{s}</a></li>" for s in ("Mail", "Print", "Share"))
    for extra in (f"<header><ul>{links}</ul></header>", '<div class="comment-list"><p>' + prose + "</p></div>", '<div id="userComments"><p>' + prose + "</p></div>", "<p><a>One</a> <a>Two</a> <a>Three</a></p>"):
        assert main_text.main_text(f"<article><p>{prose}</p>{extra}<p>End, <a href=/x>more</a></p></article>") == f"{prose}End, more"


def test_main_text_without_article():
    def p(name, length):
        return f"<p>{name} {'words ' * (length // 6)}end.</p>"

    menu = "<div><a href=/>Home</a></div><div><a href=/b>News</a></div><div><a href=/c>Shop</a></div>"
    long, short = "".join(p(f"a{i}", 400) for i in range(13)), "".join(p(f"b{i}", 100) for i in range(3))
    for body in (
        f"<div>{long}</div><section>{short}</section>", f"<section>{short}</section><div>{long}</div>",
        p("before", 200) + "<ul>" + "".join(f"<li>item {i} {'of a list ' * 12}</li>" for i in range(40)) + "</ul>" + p("after", 200),
        "<p>She wrote:</p><blockquote>" + long + "</blockquote><p>So it was.</p>",
        p("before", 90) + "<table>" + "".join(f"<tr><td>cell {i}</td><td>{i * i} pieces</td></tr>" for i in range(99)) + "</table>" + p("after", 90),
    ):
        text = " ".join(re.sub("<[^>]*>", " ", body).split())
        assert main_text.main_text(f"<body>{menu}<div>{body}</div><footer>end</footer></body>") == text
    assert main_text.main_text(f"<article>{long}</article><article>{short}</article>").count("end.") == 16


def test_quality_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [r for r in quality.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    good, bad = ([r.score for r in held if labels[r.doc_id] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)


def test_fingerprints_of_edited_documents(spark, sf001):
    """The edited text, the next document and the order of likeness, from the texts themselves."""
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()]
    found = _rows(fingerprint.fingerprints_under_edits(spark, sf001))
    prints = {}
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
    assert len(set(prints.values())) == len(prints)
    assert sum(r.near_edited >= r.near_next for r in found.values()) > 0.9 * len(found)


def test_empty_tables(docs):
    none = docs.limit(0)
    for rows in (exact_dedup.duplicate_groups(none), similar_sets.similar_groups(none), repeats.without_repeats(none), shards.assign_shards(none, 3), curriculum.mix(none, "n"), identifiers.find_identifiers(none)):
        assert rows.count() == 0

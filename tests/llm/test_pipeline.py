"""The stages of the corpus pipeline on odd rows and from end to end. All texts are made up."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from revcycle.llm import curriculum

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score double, _size long, text_sha256 string, _digest int"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and repeated texts, a repeated row, and columns named like the stages' own."""
    words = [f"word{i}" for i in range(60)]
    texts = [None, "", " ", " ".join(words), " ".join(words), " ".join(words[:50] + ["other"]), "alone here", " ".join(words[::-1])]
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s", 5, 0.5, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


def test_every_stage_takes_odd_rows(spark, docs, sf0001):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert [c for c in found.columns if c != "position"] == docs.columns, name
        assert set(map(tuple, found.select(docs.columns).collect())) <= set(map(tuple, docs.collect())), name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
    mixed = corpus_pipeline.in_training_order(spark, docs, sf0001)
    tokens = corpus_pipeline.as_tokens(spark, mixed, sf0001)
    assert tokens.count() == mixed.count() and corpus_pipeline.as_tokens(spark, mixed.limit(0), sf0001).count() == 0


def test_copies_and_near_copies_leave_one_document(spark, docs, sf0001):
    kept = [r.doc_id for r in corpus_pipeline.without_copies(spark, docs, sf0001).collect()]
    assert sorted(kept) == [2, 3, 5, 6, 7]
    kept = [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, sf0001).collect()]
    assert sorted(set(kept)) == [0, 1, 2, 3, 6, 7]


def test_pipeline_keeps_its_order(spark, sf001):
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == ["position", "doc_id", "ids", "n_tokens", "decoded_sha256"]
    rows = found.filter("position IS NOT NULL").agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("doc_id")).first()
    assert rows[0] == found.count() > rows[3] > 100 and 0 < rows[1] < rows[2] <= 1.1
    assert curriculum.TILTS[0] < 0 < curriculum.TILTS[2]

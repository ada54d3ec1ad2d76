"""From raw documents to training tokens: bad documents go, then copies and near
copies; what is left is mixed to target weights, put into training order and
encoded. Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import bpe, curriculum, exact_dedup, quality, similar_sets
from revcycle.llm.staging import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels in ``sf_dir``, does not
    reject. Null and empty texts get the score of the classifier's bias."""
    return quality.passing(docs, quality.trained(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the smallest id. Null
    and empty texts are one group; a repeated row stays once."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sets of five-word n-grams that are 80 % alike.
    Texts without words are linked with nothing and stay."""
    return similar_sets.drop_similar(docs, words=5, percent=80)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, sorted by ``position``, the moment of the
    run at which they are due. A null source is a source of its own."""
    return curriculum.training_order(docs, curriculum.count_words(F.col("text")))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at its ``position``: token ids, their number, and a digest of the text
    they decode to. A null or empty text has no tokens."""
    placed = docs.select(F.struct("position", "doc_id").alias("place"), "text")
    tokens = bpe.encode(placed, bpe.tokenizer_path(), id_column="place", decoded=True)
    return tokens.select("doc_id.position", "doc_id.doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", in_training_order),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents in ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

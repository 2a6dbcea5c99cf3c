"""Text corpus pipeline: from raw documents to packed training sequences.

``STAGES`` run in order. Each takes the session, the documents that the stage
before it kept and the folder of source tables, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import minhash, packing, preferences, quality_rules, repeats
from tripkit.llm.graphs import stored
from tripkit.llm.queries import END_TOKEN, tokenizer_file
from tripkit.sources.tables import table_path


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "labels"))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = preferences.quality_scores(docs, _labels(spark, sf_dir))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_semi")


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    verdicts = quality_rules.verdicts(docs, _labels(spark, sf_dir))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = minhash.near_duplicates(docs, percent=80)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    cut = repeats.without_repeats(docs, size=50, keep_layout=True)
    return (docs.drop("text").join(cut.select("doc_id", "text"), "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_TOKEN)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each result is stored before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder of source tables; tokenizer files
come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import (
    bpe,
    lexical,
    minhash,
    mixture,
    packing,
    preferences,
    quality_rules,
    recurrent,
    repeats,
    vectors,
    warc,
    wrappers,
)
from tripkit.session import run_dir
from tripkit.sources.tables import table_path

# Ends every document in a packed sequence.
END_TOKEN = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, root, "documents"), percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    return bpe.round_trip(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by rules with proven false-rejection rates."""
    return quality_rules.verdicts(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a third of the ids is held out from learning."""
    fold = "crc32(cast(doc_id as string)) % 3"
    scores = preferences.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), f"{fold} <> 1")
    return scores.select("doc_id", F.expr(f"{fold} = 1").alias("held_out"), "score", "predicted")


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read them back and report each capture."""
    path = f"{run_dir(spark, 'llm')}/warc"
    warc.write(_table(spark, root, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"capture:(-?\d+):", 1).cast("long")
    return warc.captures(spark, path).select(
        F.col("metadata")["page"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", F.col("metadata")["payloadlength"].cast("long")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once."""
    found = repeats.without_repeats(_table(spark, root, "documents"), size=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of cosine 0.9 or more."""
    return vectors.near_duplicates(_table(spark, root, "embeddings"), cosine=0.9)


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page."""
    return wrappers.main_text(_table(spark, root, "pages"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a seventh of the ids is held out from learning."""
    fold = "crc32(cast(doc_id as string)) % 7"
    scored = recurrent.scores(_table(spark, root, "documents"), f"{fold} <> 2")
    return scored.select("doc_id", F.expr(f"{fold} = 2").alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rank all documents for every benchmark item; the best fifty each."""
    return lexical.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), best=50)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of all documents 3 : 1 : 2 into half as many words again."""
    return mixture.mix(_table(spark, root, "documents"), weights=(3, 1, 2), percent=150, most=2)

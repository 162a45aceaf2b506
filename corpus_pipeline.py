"""Prepare documents for training a language model, stage by stage.

Texts without a language go, one document of each group of near copies stays,
personal data is masked, sources are mixed to their target weights, and the texts
are encoded. Each stage takes (spark, docs, data_dir) and works on all that the one
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import byte_bpe, language_id, mixing, near_duplicates, personal_data
from marketframe.llm.tables import fold, kept, read


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give documents without a ``lang`` the one found in their text, and drop those in which none can be found.

    Those are null texts and texts without a letter. If no document names a language, there is none to give, and all others stay as they are.
    """
    model = language_id.train(docs.where(fold("doc_id", 3) != 1))
    # the classifier gives these an answer, and only these; a condition on its answer would make Spark run it twice
    docs = docs.where(F.col("text").rlike(language_id.HAS_LETTER))
    if not model.languages:
        return docs
    return docs.withColumn("lang", F.coalesce("lang", language_id.language_column(model)("text")["lang_pred"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs.select("doc_id", "text")).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place, as in ``<EMAIL>``."""
    masked = personal_data.masked_column(personal_data.train_from_rules(docs))
    changed = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks: not at all, once or twice.

    Documents that share an id, or have none, are taken equally often.
    """
    copies = mixing.mix(kept(mixing.word_counts(docs))).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_time")
    same = docs["doc_id"].eqNullSafe(copies["doc_id"])
    return docs.join(copies, same).select(*[docs[c] for c in docs.columns], times).drop("_time")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text by the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    ranks = byte_bpe.rank_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "source", byte_bpe.encode_column("text", ranks).alias("ids"))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next begins."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir))
    return docs

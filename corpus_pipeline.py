"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and passes on what it keeps. All but the
last return the columns of ``documents``; the last returns packed pieces. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontaminate, langid, packing, pseudonyms, queries, simhash
from tallyframe.session import materialize
from tallyframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language, those without text or without a letter, and names the language of unlabelled ones.

    Documents without any label to learn languages from are judged by their letters alone.
    """
    model = langid.learn(docs, queries.vocabulary("byte_bpe_multi_50k.tiktoken"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__found", langid.identify(F.col("text"), model))
    known = found.where(F.col("__found.language") != langid.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "__found.language")).drop("__found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are linked by three bits or fewer."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which at least a twentieth of the words repeat benchmark texts."""
    found = decontaminate.find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~decontaminate.contaminated()).drop("overlap")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms; every document stays, with its length brought up to date."""
    changed = pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark)).drop("n_pseudonyms")
    return changed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences of 1024."""
    return packing.pack(docs, queries.vocabulary("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

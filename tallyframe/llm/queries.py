"""The operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (decontaminate, langid, maintext, neighbours, packing, pitmanyor, prefixtrie, pseudonyms, simhash,
                            tokencount, tokenfile, warczip, whitening)
from tallyframe.session import materialize
from tallyframe.sources.tables import read_table


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and benchmark items it shares with the benchmark, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), decontaminate.hit_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as compressed token ids and read back: position, length and checksum of each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = tokenfile.write(docs, vocabulary("word_bpe_49k.json"), end_id=1, lower_case=True)
    return tokenfile.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of documents that fill training sequences of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: size, digest and kind of each record."""
    folder = warczip.write(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return warczip.read(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to")


def pseudonym_key(spark: SparkSession) -> str:
    """The key in ``spark.tallyframe.pseudonymKey``, or one for this run alone where that is not set."""
    return spark.conf.get("spark.tallyframe.pseudonymKey", None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms, and how many values were replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def language_model(spark: SparkSession, data_dir: str) -> langid.Model:
    """A language model learned from the labelled documents of the training folds."""
    labelled = read_table(spark, data_dir, "documents").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return langid.learn(labelled, vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.withColumn("found", langid.identify(F.col("text"), language_model(spark, data_dir)))
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", maintext.main_text(F.col("html"), maintext.train()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a model that a tenth of them is held out from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pitmanyor.score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokencount.token_count(F.col("text"), vocabulary("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's place along the four main directions of all distinct ones."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def branched_conversations(turns: DataFrame) -> DataFrame:
    """Conversations in families of a hundred, each going on from up to five opening turns of its family's first.

    A conversation numbered c takes the first h turns of the family's first conversation in place of its own
    first h, with h from 0 to 5 by the checksum of c.
    """
    number = F.col("conv_id")
    first = turns.where(F.pmod(number, F.lit(100)) == 0).select(number.alias("family"), F.slice("turns", 1, 5).alias("opening"))
    own = turns.withColumn("family", number - F.pmod(number, F.lit(100))).withColumn("h", (F.crc32(number.cast("string")) % 6).cast("int"))
    opening = F.slice(F.coalesce("opening", F.array()), F.lit(1), F.col("h"))
    rest = F.slice("turns", F.col("h") + 1, F.size("turns"))
    return own.join(first, "family", "left").select("conv_id", F.concat(opening, rest).alias("turns"))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of branched conversations: who shares which opening, and the text that sharing saves."""
    turns = materialize(prefixtrie.conversation_turns(read_table(spark, data_dir, "conversations")))
    return prefixtrie.prefix_nodes(branched_conversations(turns))

"""Ready-made runs of the training-text operators over a data folder.

Each function takes (spark, data folder), reads whole tables and returns one
frame whose rows carry the integer ids of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.language import default_vocabulary, identify_languages, learn_languages
from dialtone.llm.lexical_search import rank_documents
from dialtone.llm.merkle import folded, prove_rows
from dialtone.llm.mixture import mix_sources
from dialtone.llm.neighbours import nearest_neighbours
from dialtone.llm.ngram_join import similar_groups
from dialtone.llm.packing import pack_documents
from dialtone.llm.quality import judge_quality
from dialtone.llm.repeats import remove_repeats
from dialtone.llm.simhash import near_copies
from dialtone.llm.token_files import read_token_files, write_token_files
from dialtone.llm.tokens import default_tokenizer
from dialtone.session import fresh_folder
from dialtone.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is worth keeping."""
    judged = judge_quality(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "p_good")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % alike."""
    return similar_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]), words_in_gram=3, percent=90)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    mixed, sources = mix_sources(docs, F.array("source"))
    known = spark.createDataFrame([(s, n, float(t)) for s, (n, t) in sources.items()],
                                  "name string, source_size long, target double")
    return mixed.join(F.broadcast(known), mixed.source.eqNullSafe(known.name)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", F.col("_taken").cast("long").alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document piece in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), default_tokenizer())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.filter(~held_out), default_vocabulary())
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut from each document because their passage occurred before, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    files, dictionary = write_token_files(docs, fresh_folder(spark, "token-ids"), default_tokenizer())
    return read_token_files(spark, files, dictionary)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the data set, tried on copies that lost their line breaks.

    Every document whose id has an even checksum is received without its line breaks. The
    digest of what was received is led along the proof; it reaches the root only if nothing changed.
    """
    docs = read_table(spark, data_dir, "documents")
    flat = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proved = prove_rows(docs, received={"text": flat})
    siblings = F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), "")
    reached = proved.withColumn("folded_root", folded(F.col("received_leaf"), F.col("before"), F.col("after")))
    return reached.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 3 of 64 bits."""
    return near_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

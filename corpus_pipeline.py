"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns a frame. ``run`` stores a
stage's rows in the shared scratch folder and hands them to the next one. All but
the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.components import stored
from dialtone.llm.language import default_vocabulary, identify_languages, learn_languages
from dialtone.llm.mixture import mix_sources
from dialtone.llm.ngram_join import similar_groups
from dialtone.llm.packing import pack_documents
from dialtone.llm.secrets import mask_secrets, scan_secrets
from dialtone.llm.tokens import default_tokenizer
from dialtone.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, and those that fit no learned language better than the others together."""
    model = learn_languages(docs, default_vocabulary())
    found = identify_languages(docs, model)
    return found.filter((F.col("lang_pred") != "und") & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is 80 % alike in 5-word grams.

    Of rows that repeat both id and text one stays; different texts under one id are
    judged together and all stay or go. Rows without an id can't be told apart and all stay.
    """
    groups = similar_groups(docs.select("doc_id", "text"), words_in_gram=5, percent=80)
    extra = stored(groups.filter("component_id <> doc_id").select("doc_id").distinct())
    named = docs.filter("doc_id is not null").join(extra, "doc_id", "left_anti").withColumn(
        "_text", F.xxhash64("text", F.col("text").isNull())).dropDuplicates(["doc_id", "_text"])
    return named.select(docs.columns).union(docs.filter("doc_id is null"))


def mask_leaked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace leaked credentials in the texts; every document stays."""
    masked = mask_secrets(docs, scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share: a document appears as often as the mixture uses it, which may be never."""
    mixed, _ = mix_sources(docs, F.array("source"))
    times = F.when(F.col("_taken") > 0, (F.col("_taken") / F.col("_size")).cast("int")).otherwise(0)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return pack_documents(docs.select("doc_id", "text"), default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", mask_leaked_secrets),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``embeddings`` (vec_id, embedding, label).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.llm.embedding_dedup import cluster_embeddings
from exosift.llm.frames import stage
from exosift.llm.line_dedup import remove_duplicate_lines
from exosift.llm.mixing import (
    MixConfig,
    cycling_weights,
    build_sampling_plan,
    word_count,
)
from exosift.llm.near_duplicates import cluster_near_duplicates
from exosift.llm.packing import tokenise_and_chunk, assign_chunks_to_sequences
from exosift.llm.pivot_search import quantise_embeddings, top_inner_products
from exosift.llm.pseudonyms import pseudonymise
from exosift.llm.quality import QualityModel
from exosift.llm.repeats import remove_duplicate_passages
from exosift.llm.toxicity import ToxicityModel
from exosift.plans.common import read_table

# Source weights cycle through 5, 2, 1 and split a budget of 150% of the corpus, with at most
# two copies of any document.
TRAINING_MIX = MixConfig(cycling_weights([5, 2, 1]), total_share=1.5, max_copies=2)

# Spark redacts settings with "secret" in their name from its logs. The fallback key is for demos
# only: it is public, so anyone can reverse its pseudonyms.
PSEUDONYM_KEY_SETTING = "spark.exosift.pseudonyms.secret"
_DEMO_KEY = "public trial key"

_log = logging.getLogger(__name__)


def get_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path in `tokenizer_dir` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels must not be used for training."""
    return F.expr("crc32(string(doc_id)) % 5 <=> 0").alias("held_out")


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the training split, using two grades: low and high quality."""
    ratings = _read_training_labels(spark, data_dir).selectExpr(
        "doc_id", "quality AS grade"
    )
    return QualityModel.fit(read_documents(spark, data_dir), ratings, grades=2)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one kept per cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of high quality and ``kept`` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", is_held_out(), "text")
    return fit_quality_model(spark, data_dir).grade(docs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under `TRAINING_MIX`, with its source's target."""
    doc_sizes = stage(
        read_documents(spark, data_dir).select("doc_id", "source", word_count()),
        "sizes",
    )
    return build_sampling_plan(doc_sizes, TRAINING_MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = tokenise_and_chunk(read_documents(spark, data_dir), get_tokenizer_file())
    return assign_chunks_to_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in every document using the key configured in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return pseudonymise(
        read_documents(spark, data_dir).select("doc_id", "text"), key.encode()
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component (same label, cosine >= 0.93)."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Non-toxic labels are used only to estimate the prior."""
    labels = _read_training_labels(spark, data_dir)
    docs = read_documents(spark, data_dir)
    (prior,) = labels.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 3)"
    ).first()
    model = ToxicityModel.fit(
        docs.where(~is_held_out()), labels.where("toxic = 1"), prior
    )
    return model.score(docs.select("doc_id", is_held_out(), "text")).drop("text")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, return the 10 highest inner products."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words in the corpus, keeping the first occurrence."""
    return remove_duplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_held_out())

"""Predefined jobs that each apply one operator to a full table and return the result.

The input folder holds ``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lower,
    lpad,
    octet_length,
    transform,
)

from salestrata.functions.evaluation import prevent_filter_pushdown
from salestrata.llm.chat import format_chats
from salestrata.llm.columns import null_to_empty
from salestrata.llm.language import fit_language_model, detect_language
from salestrata.llm.licenses import scan_licenses
from salestrata.llm.mixing import Mix, mix_sources, round_robin_weights
from salestrata.llm.packing import pack_documents
from salestrata.llm.quality import (
    REPORTED_STATISTICS,
    learn_quality_rules,
    assess_quality,
)
from salestrata.llm.simhash import find_near_duplicate_groups
from salestrata.llm.tokens import Vocabulary, token_count
from salestrata.llm.top_k import is_finite, top_k_by_inner_product
from salestrata.llm.toxicity import fit_toxicity_model, predict_toxicity

COUNTING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_default_mix(docs: DataFrame) -> Mix:
    """Mix sources to 150% of the word count, with round-robin weights 5, 2, 1 and max 2 epochs."""
    return mix_sources(docs, round_robin_weights(5, 2, 1), total=1.5, max_epochs=2)


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens and checksum each chunk's ids."""
    chunks = pack_documents(
        docs, Vocabulary.load(PACKING_VOCABULARY), capacity=1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding a quarter of them out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    language = detect_language("text", fit_language_model(docs.filter(~held_out)))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predicted.select("doc_id", "held_out", "language.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality statistics; apply the fixed rules and those learned from labels."""
    docs = read_table(spark, folder, "documents")
    rules = learn_quality_rules(docs, read_table(spark, folder, "labels"))
    assessed = docs.select(
        "doc_id",
        prevent_filter_pushdown(assess_quality("text", rules)).alias("quality"),
    )
    columns = [
        f"quality.{name}"
        for name in (*REPORTED_STATISTICS, "base_failed", "kept", "rule")
    ]
    return assessed.select("doc_id", *columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context length."""
    counts = read_table(spark, folder, "documents").select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        token_count("text", Vocabulary.load(COUNTING_VOCABULARY)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th vector, quantized to steps of 1/64."""
    finite = read_table(spark, folder, "embeddings").filter(is_finite("embedding"))
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = finite.select(
        "vec_id", prevent_filter_pushdown(quantized).alias("embedding")
    )
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the roles in every conversation and render it as training text."""
    return format_chats(read_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight, and report how much of each document is used."""
    return build_default_mix(read_table(spark, folder, "documents")).usage()


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List the license notices in every document, with the matching passages."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's toxicity score and spans, holding out a fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    toxicity = predict_toxicity("text", fit_toxicity_model(docs, labels))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.alias("toxicity")
    )
    predicted = (col("toxicity.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "toxicity.score", predicted, "toxicity.spans"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, and report each chunk's position."""
    return pack_with_defaults(read_table(spark, folder, "documents")).drop("ids")

"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory, which the
two filters use for training data. All stages but the last preserve their input columns, regardless
of name, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salestrata.llm.jobs import read_table, build_default_mix, pack_with_defaults
from salestrata.llm.language import fit_language_model, filter_by_language_confidence
from salestrata.llm.quality import filter_by_quality, learn_quality_rules
from salestrata.llm.simhash import drop_near_duplicates
from salestrata.storage.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, such as null or empty text."""
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return filter_by_quality(docs, learn_quality_rules(corpus, labels))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident language prediction."""
    return filter_by_language_confidence(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights; a document sampled twice yields two rows."""
    mixed = build_default_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk's ids and its position in a sequence."""
    return pack_with_defaults(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

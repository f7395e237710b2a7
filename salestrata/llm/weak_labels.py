"""Derive weak token-level labels from document-level labels.

A word is labelled toxic if most documents containing it are toxic and the association is
statistically significant. Near-duplicate documents are dropped first, because copies of one toxic
text would make all of its rare words look toxic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    lower,
    transform,
    xxhash64,
)

from salestrata.llm.columns import let, find_all_matches, shingles
from salestrata.storage.workspace import materialize

_SHINGLE_SIZE = 5
_NUM_MINHASHES = 3


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop documents that share a MinHash and a label with a document that has a smaller id."""

    def compute_signature(ngrams: Column) -> Column:
        def minhash(seed: int) -> Column:
            return array_min(
                transform(ngrams, lambda ngram: xxhash64(lit(seed), ngram))
            )

        doc_hash = xxhash64("tokens")
        return array(
            *(coalesce(minhash(seed), doc_hash) for seed in range(_NUM_MINHASHES))
        )

    signature = let(shingles(col("tokens"), _SHINGLE_SIZE), compute_signature)
    hashed = sample.select("doc_id", "toxic", explode(signature).alias("minhash"))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "minhash"))
    duplicates = hashed.withColumn("first", min_doc_id).filter(
        col("doc_id") > col("first")
    )
    return sample.join(broadcast(duplicates.select("doc_id")), "doc_id", "left_anti")


def _select_toxic_words(
    sample: DataFrame, min_purity: float, max_words: int
) -> list[str]:
    doc_words = sample.select("toxic", explode(array_distinct("tokens")).alias("word"))
    counts = materialize(
        doc_words.groupBy("word").agg(
            F.count("*").alias("docs"), count_if("toxic").alias("toxic")
        )
    )
    n_words, total, toxic_total = counts.agg(
        F.count("*"), F.sum("docs"), F.sum("toxic")
    ).first()
    if not toxic_total or toxic_total == total:
        return []
    n_docs = col("docs")
    n_toxic = col("toxic")
    base_rate = toxic_total / total

    def llr_term(count: Column, expected_rate: float) -> Column:
        return count * log(greatest(count, lit(1)) / (n_docs * expected_rate))

    # A log-likelihood ratio (LLR) this high occurs by chance at most once in exp(llr) words. By
    # Zipf's law, at most n_words / n_docs words are frequent enough to reach it.
    llr = llr_term(n_toxic, base_rate) + llr_term(n_docs - n_toxic, 1 - base_rate)
    is_toxic = (n_toxic >= max(min_purity, base_rate) * n_docs) & (
        llr > log(n_words / n_docs)
    )
    top_words = counts.filter(is_toxic).orderBy(llr.desc(), "word").limit(max_words)
    return [row.word for row in top_words.collect()]


def label_tokens(
    texts: DataFrame, *, min_purity: float = 0.75, max_words: int = 20_000
) -> DataFrame:
    """Return ``tokens`` and boolean ``tags`` for each row of ``texts``.

    Expects a bounded sample from ``sample_labelled_texts``. Up to ``max_words`` words are tagged.
    For each, at least ``min_purity`` of the documents containing it must be toxic. Nothing is
    tagged unless both classes are present.
    """
    tokens = find_all_matches(lower("text"), r"[\p{L}\p{M}]+").alias("tokens")
    toxic = col("label").cast("boolean").alias("toxic")
    sample = materialize(texts.select("doc_id", toxic, tokens))
    toxic_words = _select_toxic_words(
        _drop_near_duplicates(sample), min_purity, max_words
    )
    tags = transform("tokens", lambda token: token.isin(toxic_words))
    return sample.select("tokens", tags.alias("tags"))

"""Pipeline that turns raw documents into the token ids of a training mixture.

Toxicity filtering runs first, so deduplication never keeps a toxic document over a clean copy.
Line and near-duplicate removal run next, so source weights are based on deduplicated word
counts. Mixing intentionally upsamples some documents, and the copies keep their ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from noticemill.llm.bpe.codec import encode, load_vocabulary
from noticemill.llm.corpus import (
    WORD_PATTERN,
    read_documents,
    temp_column_names,
    text_or_empty,
)
from noticemill.llm.jaccard.join import drop_near_duplicates
from noticemill.llm.line_dedup import remove_repeated_lines
from noticemill.llm.mixing import apply_mixture, cyclic_weights, plan_mixture
from noticemill.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_training_labels,
)
from noticemill.llm.toxicity.classifier import fit_toxicity
from noticemill.sources.scratch import stage


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the corpus and drop the documents it flags."""
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).reject(
        docs, TOXICITY_THRESHOLD
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that this leaves without words."""
    (removed_col,) = temp_column_names(docs, "removed")
    is_modified = size(removed_col) > 0
    cleaned_df = remove_repeated_lines(docs, min_lines=1, runs_column=removed_col)
    cleaned_df = cleaned_df.filter(~is_modified | col("text").rlike(WORD_PATTERN))
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(removed_col)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words."""
    return apply_mixture(docs, plan_mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether the encode/decode round trip is lossless."""
    return encode(docs, load_vocabulary(spark), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("lossless"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is written to the shared scratch directory and read back, so losing an
    executor never forces earlier stages to be recomputed.
    """
    docs = read_documents(spark, sf_dir)
    previous = None
    for name, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs

"""Reports that run each operator on a data directory's ``documents``, with one row per document.

Long outputs such as texts, token ids and spans include digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from noticemill.llm import licenses, secrets
from noticemill.llm.bpe.codec import encode, load_vocabulary
from noticemill.llm.corpus import read_documents, read_labels, text_or_empty
from noticemill.llm.exact_dedup import mark_exact_duplicates
from noticemill.llm.jaccard.join import near_duplicate_components
from noticemill.llm.line_dedup import remove_repeated_lines
from noticemill.llm.mixing import cyclic_weights, plan_mixture
from noticemill.llm.quality import score_quality
from noticemill.llm.sharding import assign_shards
from noticemill.llm.toxicity.classifier import fit_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter decision, with the underlying metrics and flags."""
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        array_join("flags", ",").alias("flags"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    encoded = encode(
        read_documents(spark, data_dir), load_vocabulary(spark), round_trip=True
    )
    token_ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept."""
    return mark_exact_duplicates(
        read_documents(spark, data_dir), keep="largest"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its base phrases."""
    base_detections = F.filter(
        "detections", lambda detection: detection["priority"] == licenses.BASE
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the removed line ranges."""

    def add_run_length(acc: Column, run: Column) -> Column:
        return acc + run["last_line"] - run["first_line"] + 1

    formatted_ranges = transform(
        "removed", lambda r: concat_ws("-", r["first_line"], r["last_line"])
    )
    return remove_repeated_lines(read_documents(spark, data_dir), min_lines=1).select(
        "doc_id",
        "text",
        aggregate("removed", lit(0).cast("bigint"), add_run_length).alias(
            "n_removed_lines"
        ),
        array_join(formatted_ranges, ",").alias("removed_lines"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with sources weighted 5, 2 and 1 round-robin."""
    docs = read_documents(spark, data_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of sixteen shards of nearly equal byte size."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicate_components(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a quarter of the labels held out."""
    docs = read_documents(spark, data_dir)
    scored = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of suspected secrets in each document, with counts by pattern."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    pattern_kinds = [kind for kind in secrets.SECRET_KINDS if kind != "random"]
    return secrets.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_findings(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split. The rest are held out for evaluation."""
    return read_labels(spark, data_dir).filter(~_is_holdout())


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2

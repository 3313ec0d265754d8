"""Tokenize announcement text into phrases on full-width punctuation and compute phrase statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
)

from noticemill.functions.text import PHRASE_DELIMITERS, split_phrases
from noticemill.operators.ranking import top_per_group
from noticemill.operators.skew import HotKeys, find_hot_keys, lookup_join
from noticemill.plans.vocabulary import filter_by_vocabulary
from noticemill.sources.tables import read_table


def tokenize_files(
    spark: SparkSession,
    source: str,
    target: str,
    file_count: int = 5,
    delimiters: str = PHRASE_DELIMITERS,
) -> DataFrame:
    """Tokenize text files into a new directory, keeping empty tokens, and read the output back."""
    tokens = spark.read.text(source).select(explode(split_phrases("value", delimiters)))
    tokens.repartition(file_count).write.text(target)
    return spark.read.text(target).toDF("token")


def explode_phrases(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Explode each line into one row per non-empty ``token`` and drop ``line_text``.

    If ``distinct`` is true, tokens are deduplicated within each line.
    """
    phrases = split_phrases("line_text")
    tokens = lines.withColumn(
        "token", explode(array_distinct(phrases) if distinct else phrases)
    )
    return tokens.filter(col("token") != "").drop("line_text")


def count_phrases(lines: DataFrame) -> DataFrame:
    """Count the occurrences and distinct announcements for each phrase."""
    return (
        explode_phrases(lines)
        .groupBy("token")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("news_id").alias("announcement_count"),
        )
    )


def _extract_document_phrases(lines: DataFrame, document_types: DataFrame) -> DataFrame:
    """Return one row per announcement and distinct ``token``, with the announcement's ``types``.

    Each announcement is concatenated and joined to its types before tokenizing, so it is shuffled
    only once. Announcements with too many lines for one task are tokenized first and distributed
    across tasks.
    """
    join_key = ["news_id"]
    hot_keys = find_hot_keys(lines, join_key)
    document_text = array_join(collect_set("line_text"), PHRASE_DELIMITERS[0])
    documents = (
        hot_keys.light(lines, join_key)
        .groupBy(join_key)
        .agg(document_text.alias("line_text"))
    )
    regular_tokens = explode_phrases(
        lookup_join(documents, document_types, join_key, hot=HotKeys({})), distinct=True
    )
    if not hot_keys:
        return regular_tokens
    skewed_tokens = (
        explode_phrases(hot_keys.heavy(lines, join_key))
        .select(*join_key, "token")
        .distinct()
    )
    return regular_tokens.unionByName(
        lookup_join(
            skewed_tokens,
            hot_keys.heavy(document_types, join_key),
            join_key,
            hot=hot_keys,
        )
    )


def find_discriminative_phrases(
    lines: DataFrame,
    events: DataFrame,
    vocabulary: DataFrame,
    top_n: int = 10,
    min_announcements: int = 3,
) -> DataFrame:
    """Find the top phrases per known event type, by the share of their announcements with that type."""
    known_events = filter_by_vocabulary(events, vocabulary)
    document_types = known_events.groupBy("news_id").agg(
        collect_set("event_type").alias("types")
    )
    # Also count every announcement under a null type to get each phrase's total in the same pass.
    types_with_null = array_append(coalesce("types", array()), lit(None).cast("string"))
    token_total = F.max("type_announcements").over(Window.partitionBy("token"))
    shares = (
        _extract_document_phrases(lines, document_types)
        .select("token", explode(types_with_null).alias("event_type"))
        .groupBy("token", "event_type")
        .agg(count("*").alias("type_announcements"))
        .filter(col("type_announcements") >= min_announcements)
        .withColumn("token_announcements", token_total)
        .filter(col("event_type").isNotNull())
        .withColumn(
            "type_share", col("type_announcements") / col("token_announcements")
        )
    )
    sort_order = [desc("type_share"), desc("type_announcements"), "token"]
    return top_per_group(shares, ["event_type"], sort_order, top_n).select(
        "event_type",
        "rk",
        "token",
        "type_announcements",
        "token_announcements",
        "type_share",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each phrase's occurrence count and the number of announcements that contain it."""
    return count_phrases(read_table(spark, data_dir, "announcement_lines"))


def event_type_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 10 most discriminative phrases per event type, for vocabulary maintenance."""
    return find_discriminative_phrases(
        read_table(spark, data_dir, "announcement_lines"),
        read_table(spark, data_dir, "announcement_events"),
        read_table(spark, data_dir, "event_types"),
    )

"""Encode a corpus to token ids, and decode ids to text.

Spark counts words across the corpus and precomputes BPE merges for the most frequent ones. These
are compiled into a transducer, which each executor fetches once and memory-maps. Encoding is then
a map with no shuffle: words are looked up in the transducer, and misses fall back to regular BPE
merging. The lexicon therefore affects only performance, never the token ids.
"""

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length

from noticemill.llm import arrays
from noticemill.llm.bpe.transducer import Transducer
from noticemill.llm.bpe.vocabulary import Vocabulary
from noticemill.llm.corpus import (
    limit_arrow_batch_size,
    temp_column_names,
    valid_utf8_text,
)
from noticemill.sources import files
from noticemill.sources.scratch import scratch_root, stage

# Maximum word length in bytes. Together with the word limit, this bounds the lexicon's size.
_MAX_ENTRY_LENGTH = 48
# Sets the minimum word frequency so that at most this many candidates per lexicon entry qualify.
_CANDIDATES = 100
# Each distinct word is encoded once per slice, so larger slices than the default are faster.
_SLICE_BYTES = 2**21


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = (
        path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"
    )
    return Vocabulary.parse(files.read_text(spark, path))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_words: int = 100_000,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` text column.

    Special tokens are not added, but any in the text map to their ids. Null or empty text yields
    no ids. Invalid UTF-8 bytes are encoded as U+FFFD. Duplicate rows are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    lexicon_file = _distribute_lexicon(
        docs.sparkSession, compile_lexicon(docs, vocabulary, lexicon_words)
    )
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    @arrow_udf(
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in output_types.items())}>"
    )
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer.mapped(SparkFiles.get(lexicon_file))
        for texts in arrays.iter_slices(batches, _SLICE_BYTES):
            ids = _encode_slice(texts, vocabulary, transducer)
            fields = [ids, vocabulary.join(ids)] if round_trip else [ids]
            yield pa.StructArray.from_arrays(fields, list(output_types))

    (encoded_col,) = temp_column_names(docs, "encoded")
    encoded_df = docs.withColumn(encoded_col, encode_batches(valid_utf8_text()))
    return encoded_df.withColumns(
        {name: col(encoded_col)[name] for name in output_types}
    ).drop(encoded_col)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, including special tokens. Null ids yield no text."""

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.join(ids)

    return df.withColumn("decoded", decode_ids("token_ids"))


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> Transducer:
    """Compile a transducer for up to ``max_words`` of the most frequent words in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in arrays.iter_slices((batch[0] for batch in batches), _SLICE_BYTES):
            words, _ = vocabulary.split(texts)
            distinct_words = words.dictionary.cast(pa.binary())
            yield pa.record_batch(
                {"word": distinct_words, "count": np.bincount(words.indices)}
            )

    @arrow_udf("array<int>")
    def apply_merges(words: pa.Array) -> pa.Array:
        return vocabulary.merge(words)

    word_counts = stage(
        docs.select(valid_utf8_text())
        .mapInArrow(count_words, "word binary, count bigint")
        .filter(length("word") <= _MAX_ENTRY_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 1),
        "words",
        total=F.sum("count"),
    )
    min_count = (word_counts.measured["total"] or 0) / (_CANDIDATES * max(max_words, 1))
    candidates_df = word_counts.rows.filter(col("count") >= min_count)
    top_words = stage(
        candidates_df.orderBy(desc("count"), "word").limit(max_words), "frequent"
    )
    entries = top_words.rows.select("word", apply_merges("word")).toArrow()
    word_counts.discard()
    top_words.discard()
    return Transducer.compile(zip(*(column.to_pylist() for column in entries.columns)))


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Distribute the lexicon to all executors and return its ``SparkFiles`` name.

    It is not stored as a scratch table, because replacement executors must still be able to fetch it.
    """
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{scratch_root(spark)}/{name}"
    files.write_bytes(spark, path, lexicon.to_bytes())
    spark.sparkContext.addFile(files.qualify_path(spark, path))
    return name


def _encode_slice(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    words, text_offsets = vocabulary.split(texts)
    in_lexicon, lexicon_ids = lexicon.translate(words.dictionary)
    encodings = pa.concat_arrays(
        [lexicon_ids, vocabulary.merge(words.dictionary.filter(~in_lexicon))]
    )
    encoding_idx = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    ids_by_word = encodings.take(encoding_idx[words.indices.to_numpy()])
    return arrays.to_list_array(
        ids_by_word.values, ids_by_word.offsets.to_numpy()[text_offsets]
    )

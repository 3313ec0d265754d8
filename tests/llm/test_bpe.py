"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from noticemill.llm.bpe.codec import decode, encode
from noticemill.llm.bpe.transducer import Transducer
from noticemill.llm.bpe.vocabulary import Vocabulary
from noticemill.llm.queries import token_round_trip
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    add_colliding_columns,
    corpus,
    random_prose,
)
from tests.support import sort_rows, sample_dir, read_table_rows, to_sorted_tuples

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / "byte_bpe_50k.json").read_text(encoding="utf-8")
VOCABULARY = Vocabulary.parse(TOKENIZER_JSON)
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)

EDGE_CASE_FRAGMENTS = [
    *"'''stdmrevlS   \n\t\r\x1c\x85 　.!1²é文😀́",
    "<|endoftext|>",
    "<|",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=40)


def reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_split_and_merge_match_reference_tokenizer(texts):
    words, offsets = VOCABULARY.split(pa.array(texts, pa.string()))
    merged = VOCABULARY.merge(words.dictionary).take(words.indices)
    actual = [
        merged[start:end].flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [reference_token_ids(text) for text in texts]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", max_size=5), st.lists(st.integers(0, 2), max_size=4))
)
def test_transducer_translates_only_compiled_entries(entries):
    transducer = Transducer.compile(
        (word.encode(), ids) for word, ids in entries.items()
    )
    lookup_words = [*entries, "", "a", "ab", "bab", "c", "aaaaaaa"]
    known_mask, ids = transducer.translate(pa.array(lookup_words))
    actual = [
        word_ids if is_known else None
        for is_known, word_ids in zip(known_mask, ids.to_pylist())
    ]
    assert actual == [entries.get(word) for word in lookup_words]


def test_transducer_shares_suffixes_and_is_memory_mapped(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"kick": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = [
        (stem + suffix, [stem_id, suffix_id])
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    ]
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    mapped = Transducer.mapped(str(tmp_path / "lexicon"))
    # 11 stem arcs (12 letters minus the shared k), 5 suffix arcs, and 1 end-of-word arc.
    assert len(mapped.arcs) == 11 + 5 + 1
    assert not mapped.arcs.flags.owndata and not mapped.arcs.flags.writeable
    assert mapped.translate(pa.array(["kicked"]))[1].to_pylist() == [[3, 9]]


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_edge_case_and_long_docs_round_trip_with_any_lexicon_size(spark, lexicon_words):
    rng = random.Random(14)
    long_word = "".join(rng.choices("abcdefghé", k=20_000))
    docs = [
        *EDGE_CASE_DOCS,
        (1, random_prose(rng, 50_000)),
        (2, long_word),
        (3, "=" * 999 + " " * 999),
    ]
    docs += [(4, "a <|endoftext|> b<|endoftext|>"), (5, "cut <|endof"), (6, "text|>")]
    encoded = encode(
        add_colliding_columns(corpus(spark, docs)), VOCABULARY, lexicon_words
    )
    decoded = decode(encoded, VOCABULARY)
    expected = sort_rows(
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in docs
    )
    assert (
        to_sorted_tuples(decoded.select("doc_id", "token_ids", "decoded")) == expected
    )
    assert_passed_through(decoded)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(15)
    id_lists = [rng.choices([*range(300), 50256, 60000], k=12) for _ in range(200)]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None]], "token_ids array<int>"
    )
    for row in decode(df, VOCABULARY).collect():
        assert row.decoded == LIBRARY.decode(
            row.token_ids or [], skip_special_tokens=False
        )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert encode(docs, VOCABULARY).select("token_ids").first()[
        0
    ] == reference_token_ids("a�b")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(
            (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
        )


def test_empty_input_returns_no_rows(spark):
    assert encode(corpus(spark, []), VOCABULARY).select("token_ids").collect() == []


def test_round_trip_query_matches_reference_tokenizer(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = sample_dir("sf0.01")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc in read_table_rows(data_dir, "documents")
        for ids in [reference_token_ids(doc["text"])]
    ]
    assert to_sorted_tuples(token_round_trip(spark, data_dir)) == sort_rows(expected)

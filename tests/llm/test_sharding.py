"""Tests for splitting documents into shards balanced by byte size."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from noticemill.llm.queries import shard_assignment
from noticemill.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    add_colliding_columns,
    corpus,
    random_prose,
)
from tests.support import sort_rows, sample_dir, read_table_rows, to_sorted_tuples


def bytes_per_shard(rows):
    """Return total bytes per shard, asserting that each shard's slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(5, 40)) for _ in range(2000)]
    docs = list(enumerate([*texts, *texts, *[random_prose(rng, 25)] * 2000]))
    rows = assign_shards(corpus(spark, docs), 8).collect()
    sizes = bytes_per_shard(rows)
    assert all(abs(sizes[shard] / (sizes.total() / 8) - 1) < 0.02 for shard in range(8))
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert shard_counts[docs[-1][1]] >= 3
    assert all(shard_counts[text] == 1 for text in texts)


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = [*EDGE_CASE_DOCS, (1, "long " * 200_000)]
    sharded_df = assign_shards(add_colliding_columns(corpus(spark, docs)), 4)
    expected = sort_rows(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in docs
    )
    assert to_sorted_tuples(sharded_df.select("doc_id", "size")) == expected
    assert bytes_per_shard(sharded_df.collect()).keys() <= {0, 1, 2, 3}
    assert_passed_through(sharded_df, "size")


def test_handles_empty_input(spark):
    assert assign_shards(corpus(spark, []), 4).select("shard", "slot").collect() == []


def test_writes_rows_in_slot_order_regardless_of_input_partitioning(spark, tmp_path):
    docs_df = corpus(spark, [(n, f"text {n}") for n in range(500)])
    write_shards(docs_df.repartition(7), str(tmp_path / "shards"), 3)
    written = []
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            doc_id
            for path in part_files
            for doc_id in pq.read_table(path)["doc_id"].to_pylist()
        ]
        written += [(doc_id, shard, slot) for slot, doc_id in enumerate(ids)]
    assert sort_rows(written) == to_sorted_tuples(
        assign_shards(docs_df, 3).select("doc_id", "shard", "slot")
    )


def test_query_balances_shards_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    rows = shard_assignment(spark, data_dir).collect()
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    sizes = bytes_per_shard(rows)
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max_doc_size for shard in range(16)
    )

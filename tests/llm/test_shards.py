"""Test packet-based key counts and lookups, from a single shard to far more shards than keys."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from beatgrid.llm.documents import choose_num_partitions
from beatgrid.llm.shards import (
    decode_responses,
    lookup_packet_values,
    build_packets,
    aggregate_packet_counts,
)
from tests.support import collect_rows


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_lookup_returns_global_counts_for_keys_in_each_block(spark, shards):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 40)
    blocks = [np.unique(rng.choice(keys, size)) for size in (1, 30, 60)]
    packets = pa.concat_tables(
        build_packets(block_keys, np.ones_like(block_keys), shards, block_id)
        for block_id, block_keys in enumerate(blocks)
    )
    packets = spark.createDataFrame(packets)
    expected = Counter(np.concatenate(blocks).tolist())
    counts_df = aggregate_packet_counts(packets, shards)
    assert dict(collect_rows(counts_df)) == expected

    responses = lookup_packet_values(
        packets,
        counts_df.filter("key > 0").selectExpr("key", "double(count) AS value"),
        shards,
    ).toArrow()
    for block_id, block_keys in enumerate(blocks):
        actual_keys, values = decode_responses(
            responses.filter(pc.field("block") == block_id)
        )
        assert actual_keys.tolist() == block_keys.tolist() and values.tolist() == [
            expected[key] * (key > 0) for key in block_keys
        ]


def test_partition_count_is_one_per_group_only_for_small_inputs(spark):
    assert choose_num_partitions(spark, 10) == 10
    assert 100_000 < choose_num_partitions(spark, 6_000_000) < 200_000

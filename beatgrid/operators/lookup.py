"""Size-aware joins between a very large table and a lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from beatgrid.concurrency import submit_background_task, once
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.beatgrid.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

SALTS_SETTING = "spark.beatgrid.joinSalts"
DEFAULT_SALTS = 256

_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_ROWS = 2000
_MAX_HOT_KEYS = 100
_WORD_BYTES = 8

# Split-block Bloom filter with 16 bits per key: each key's hash sets one bit in every word of a single block.
_BLOCK_BITS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(8)
}
_BLOCK_BYTES = (len(_BLOCK_BITS) + 3) * _WORD_BYTES
_KEYS_PER_BLOCK = 32


class Lookup:
    """A checkpointed lookup table that picks a broadcast or shuffle join based on its measured size.

    Catalyst cannot estimate the size of an exploded or aggregated table, and adaptive query execution only
    learns it after starting to shuffle the large side. Measuring up front avoids that shuffle without
    risking an oversized broadcast. Additional `aggregates` are computed in the same pass. The pass runs in the
    background until its result is needed, so a query's lookup tables are prepared concurrently.
    """

    def __init__(self, df: DataFrame, **aggregates: str):
        self._spark = df.sparkSession
        row_bytes = " + ".join(
            _estimate_bytes(f"`{field.name}`", field.dataType) for field in df.schema
        )
        aggregates["bytes"] = f"sum({_WORD_BYTES}L + {row_bytes})"
        self._measured = submit_background_task(
            self._spark, lambda: checkpoint_and_measure(df, **aggregates)
        )

    @property
    def frame(self) -> DataFrame:
        """The checkpointed lookup table."""
        return self._measured.result()[0]

    @property
    def stats(self) -> dict[str, Any]:
        """Table statistics: `rows`, `bytes` and any additional aggregates."""
        return self._measured.result()[1]

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast limit."""
        return (self.stats["bytes"] or 0) <= _get_broadcast_limit(self._spark)

    def join(
        self,
        large: DataFrame,
        keys: Mapping[str, str],
        how: str = "inner",
        where: str = "true",
        skewed: bool = True,
    ) -> DataFrame:
        """Join `large` with this table; `how` is inner, left, left_semi or left_anti.

        `keys` maps this table's join columns, which are dropped from the result, to expressions over `large`.
        `where` is an additional join condition. The two sides must not share a column name.
        Falls back to `shuffle_join` if the table is too large to broadcast.
        """
        if self.is_small:
            return _join(large, F.broadcast(self.frame), keys, how, where)
        return shuffle_join(
            large,
            self.frame,
            keys,
            how,
            where,
            find_hot_keys(large, self.frame, keys) if skewed else [],
        )


class KeySet:
    """A set of distinct keys that match only a small fraction of the rows in a very large table.

    If the set is too large to broadcast, a Bloom filter is broadcast instead, so the rows it rejects are never
    shuffled. The filter is capped at the broadcast limit; overfilling it only raises the false positive rate.
    In both public methods, `keys` maps every column of the set to an expression over `large`.
    """

    def __init__(self, df: DataFrame):
        self._columns = df.columns
        self._keys = Lookup(df.selectExpr("*", "true AS _found"))

    def flag_candidates(
        self, large: DataFrame, keys: Mapping[str, str], flag_col: str
    ) -> DataFrame:
        """Flag rows whose key may be in the set, without a shuffle. Allows false positives but no false negatives.

        Rows with equal keys get the same flag, even across tables.
        """
        if self._keys.is_small:
            joined = self._keys.join(large, keys, "left")
        else:
            blocks, block_expr = self._filter()
            keys_not_null = " AND ".join(
                f"({expr}) IS NOT NULL" for expr in keys.values()
            )
            key_hash = _key_hash(
                self._keys.frame, {column: keys[column] for column in self._columns}
            )
            hashed = large.selectExpr(
                "*", f"IF({keys_not_null}, {key_hash}, NULL) AS _hash"
            )
            all_bits_set = " AND ".join(
                f"({word} & {bit}) != 0" for word, bit in _BLOCK_BITS.items()
            )
            joined = _join(
                hashed,
                F.broadcast(blocks),
                {"_block": block_expr},
                "left",
                all_bits_set,
            ).drop("_hash", *_BLOCK_BITS)
        return joined.selectExpr(
            "* EXCEPT (_found)", f"_found IS NOT NULL AS {flag_col}"
        )

    def remove_from(self, large: DataFrame, keys: Mapping[str, str]) -> DataFrame:
        """Anti join `large` against the exact key set. `large` may be read more than once and must be deterministic."""
        if self._keys.is_small:
            return self._keys.join(large, keys, "left_anti")
        flagged = self.flag_candidates(large, keys, "_candidate")
        # Use an outer join: Catalyst would push an anti join below the filter and shuffle every row.
        false_positives = (
            self._keys.join(flagged.filter("_candidate"), keys, "left")
            .filter("_found IS NULL")
            .drop("_found")
        )
        return (
            flagged.filter("NOT _candidate")
            .unionByName(false_positives)
            .drop("_candidate")
        )

    @once
    def _filter(self) -> tuple[DataFrame, str]:
        """Build the Bloom filter and return its blocks and the expression that maps `_hash` to a block."""
        keys_df = self._keys.frame
        num_blocks = min(
            self._keys.stats["rows"] // _KEYS_PER_BLOCK,
            _get_broadcast_limit(keys_df.sparkSession) // _BLOCK_BYTES,
        )
        block_expr = f"pmod(xxhash64(_hash), {max(num_blocks, 1)})"
        hashes = keys_df.selectExpr(
            f"xxhash64({', '.join(self._columns)}) AS _hash"
        ).selectExpr("*", f"{block_expr} AS _block")
        word_aggs = [
            F.expr(f"bit_or({bit}) AS {word}") for word, bit in _BLOCK_BITS.items()
        ]
        # Repartition first; otherwise partial aggregation would make every task shuffle nearly a full filter.
        blocks = hashes.repartition("_block").groupBy("_block").agg(*word_aggs)
        return checkpoint(blocks).selectExpr("*", "true AS _found"), block_expr


def find_hot_keys(
    large: DataFrame, side: DataFrame, keys: Mapping[str, str]
) -> list[int]:
    """Return hashes of the most frequent join keys in `large`. Any other key has few rows, or under 1% of the total.

    Sampling is sufficient because the result only affects the query plan. Streams are skipped: they cannot be
    measured, but their micro-batches are small.
    """
    if large.isStreaming:
        return []
    sample = large.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
        f"{_key_hash(side, keys)} AS key"
    )
    counts = (
        sample.groupBy("key")
        .count()
        .filter(f"count >= {_HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION}")
    )
    return [
        row.key for row in counts.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS)
    ]


def shuffle_join(
    large: DataFrame,
    side: DataFrame,
    keys: Mapping[str, str],
    how: str,
    where: str,
    hot: Sequence[int],
) -> DataFrame:
    """Run a sort-merge join, salting the `hot` keys to reduce skew. Only hot-key rows of `side` are replicated.

    The salt comes from the input partition ID, so it spreads even identical rows and is reproducible
    when a task is retried.
    """
    if hot:
        num_salts = int(large.sparkSession.conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))
        is_hot = f"IN ({', '.join(f'{key}L' for key in hot)})"
        num_copies = f"IF(xxhash64({', '.join(keys)}) {is_hot}, {num_salts}, 1)"
        side = side.selectExpr("*", f"explode(sequence(0, {num_copies} - 1)) AS _copy")
        salt = f"IF({_key_hash(side, keys)} {is_hot}, spark_partition_id() % {num_salts}, 0)"
        large = large.selectExpr("*", f"{salt} AS _salt")
        keys = {**keys, "_copy": "_salt"}
    return _join(large, side.hint("merge"), keys, how, where).drop("_salt")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _join(
    large: DataFrame, side: DataFrame, keys: Mapping[str, str], how: str, where: str
) -> DataFrame:
    condition = " AND ".join(
        [*(f"{column} = ({expr})" for column, expr in keys.items()), f"({where})"]
    )
    return large.join(side, F.expr(condition), how).drop(*keys)


def _key_hash(side: DataFrame, keys: Mapping[str, str]) -> str:
    """Build SQL that hashes the large side's join key, cast to the types in `side` because hashes depend on type."""
    dtypes = dict(side.dtypes)
    return f"xxhash64({', '.join(f'try_cast({expr} AS {dtypes[column]})' for column, expr in keys.items())})"


def _estimate_bytes(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size, in bytes, when broadcast."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                str(2 * _WORD_BYTES),
                *(
                    _estimate_bytes(f"{value}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _estimate_bytes("item", data_type.elementType)
        if "item" in element_bytes:
            return f"{3 * _WORD_BYTES} + coalesce(aggregate({value}, 0L, (total, item) -> total + {element_bytes}), 0)"
        return f"{3 * _WORD_BYTES} + coalesce(bigint(array_size({value})) * ({element_bytes}), 0)"
    return str(_WORD_BYTES)

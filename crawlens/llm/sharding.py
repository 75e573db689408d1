"""Sharding by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  Only a shard over the
byte limit is split on another bit, so shards differ in depth and all fit the limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed

#: Bits added at once to what is still too large after the first look.
MORE_BITS = 6


def _prefix(bits: Column, depth: Column) -> Column:
    """The leading ``depth`` bits of a 64-bit value (a shift by 64 would be one by 0)."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", bits, (64 - depth).cast("int")))


def shards(docs: DataFrame, size: Column, limit: int) -> DataFrame:
    """Assign every row to a shard of at most ``limit`` bytes.

    Returns doc_id, n_bytes, shard (its hash bits, empty if one shard holds all), depth
    and shard_bytes.  The first 32 bits hash the id, so a document is found by its id; the
    others hash the row's place, so rows with the same id can still be parted.  A single
    row over the limit has a shard of its own.  A null id is hashed like any other value.
    """
    place = F.call_function("shiftrightunsigned", F.xxhash64(F.monotonically_increasing_id()), F.lit(32))
    by_id = F.xxhash64("doc_id").bitwiseAND(F.lit(-(2**32)))
    open_ = checkpointed(docs.select("doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), by_id.bitwiseOR(place).alias("bits")))
    total = open_.agg(F.sum("n_bytes")).first()[0] or 0
    depth, step = 0, max(1, math.ceil(math.log2(max(1, total / limit))) + 3)
    found = None
    while True:
        deepest = min(64, depth + step)
        levels = F.transform(F.sequence(F.lit(depth), F.lit(deepest)), lambda level: F.struct(level.alias("depth"), _prefix(F.col("cell_bits"), level).alias("prefix")))
        cells = open_.withColumn("cell", _prefix(F.col("bits"), F.lit(deepest))).groupBy("cell")
        cells = checkpointed(cells.agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n"), F.first("bits").alias("cell_bits")))
        around = cells.withColumn("level", F.explode(levels)).select("cell", "n_bytes", "n", "level.*")
        whole = around.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n")).where((F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == 64))
        shard = F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf")
        leaves = checkpointed(around.select("cell", "depth", "prefix").join(whole.drop("n"), ["depth", "prefix"]).groupBy("cell").agg(shard))
        keyed = open_.withColumn("cell", _prefix(F.col("bits"), F.lit(deepest)))
        placed = keyed.join(leaves, "cell").select("doc_id", "n_bytes", "leaf.*")
        found = placed if found is None else found.union(placed)
        if cells.join(leaves, "cell", "left_anti").isEmpty():
            break
        open_ = checkpointed(keyed.join(leaves, "cell", "left_anti").drop("cell"))
        depth, step = deepest, MORE_BITS
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return found.select("doc_id", "n_bytes", name.alias("shard"), "depth", "shard_bytes")

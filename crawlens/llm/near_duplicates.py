"""Near-duplicate texts by SetSketch registers.

1. Each text's set of word shingles is hashed, and sketched: a register is the truncated
   logarithm of the set's smallest exponential value, so equal registers are likely for
   similar sets, and sketches of parts could be merged by their maximum.
2. Texts with equal sets fall into one class at once; one member stands for it.
3. Bands of registers bring similar sets into a common bucket.  Buckets that overlap form
   a neighbourhood, found over the buckets' smallest members without listing pairs.
4. Within a neighbourhood the registers of two sets give the likelihood of their
   similarity.  Sets that may reach the limit are compared in full, in square blocks;
   a block returns a spanning tree of its links, never all pairs.
5. Connected links are groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.llm.components import connected_components
from crawlens.session import checkpointed

#: Sketch: bands of registers, the registers' base, and the rate of the exponential values.
BANDS, ROWS, BASE, RATE = 32, 5, 1.001, 20.0
REGISTERS = BANDS * ROWS
#: Bytes of text hashed together, sets compared in one block, and sets dealt to one group of small neighbourhoods.
TOGETHER, BLOCK, DEALT = 2_000_000, 256, 500
#: An estimate below the limit by four standard errors rules a pair out.
MARGIN = 4 * (0.8 * 0.2 / REGISTERS) ** 0.5

_LOWER = np.arange(256, dtype="uint8")
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)
_MULTIPLY, _ADD = (_RANDOM.integers(0, 2**31, (REGISTERS, 1), dtype="uint32") * np.uint32(2) + np.uint32(1) for _ in range(2))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, "uint64")
    out[0] = 1
    return np.cumprod(out, dtype="uint64")


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text with
    fewer words than a shingle has its whole sequence as one; one without words has none.
    """
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = _LOWER[np.frombuffer(b" " + b" ".join(coded) + b" ", "uint8")]
    edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTES[data] * _powers(int(_STEP), size)[: len(data)], dtype="uint64")])
    hashed = _mix((sums[ends] - sums[starts]) * _powers(int(_BACK), size)[starts])
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(c) + 1 for c in coded)]))
    out = []
    for a, b in zip(bounds, bounds[1:]):
        n = min(words, b - a)
        if not n:
            out.append(np.zeros(0, "uint64"))
            continue
        total = np.zeros(b - a - n + 1, "uint64")
        for i in range(n):
            total = total * _STEP + hashed[a + i : b - n + 1 + i]
        out.append(np.unique(_mix(total + np.uint64(n))))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The set's SetSketch: per register, the smallest exponential value on a logarithmic scale."""
    if not len(shingles):
        return np.zeros(REGISTERS, "uint16")
    least = np.full(REGISTERS, 2**32 - 1, "uint32")
    for at in range(0, len(shingles), 4096):
        x = (shingles[at : at + 4096] >> np.uint64(32)).astype("uint32") * _MULTIPLY
        x += _ADD
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x45D9F3B)
        np.minimum(least, x.min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("uint16")


def may_reach(sketches: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For all pairs: is the likeliest Jaccard similarity at least ``similarity``?

    The joint likelihood of two SetSketches depends on how many registers are larger,
    smaller and equal, given the sets' sizes.  It has one peak, so its slope at
    ``similarity`` tells on which side the peak lies.
    """
    n = len(sketches)
    out = np.zeros((n, n), bool)
    scale = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * scale) / np.log(BASE)
    slope = lambda x: scale / (1 - x * scale) / np.log(BASE)
    for at in range(0, n, 32):
        part = sketches[at : at + 32, None, :]
        more, less = (part > sketches).sum(axis=2), (part < sketches).sum(axis=2)
        u = sizes[at : at + 32, None] / (sizes[at : at + 32, None] + sizes)
        up, down = u - (1 - u) * similarity, 1 - u - u * similarity
        fits = (up > 0) & (down > 0)
        up, down = np.where(fits, up, 0.5), np.where(fits, down, 0.5 * (1 - 1e-9))
        equal = np.maximum(1 - chance(up) - chance(down), 1e-9)
        rise = (REGISTERS - more - less) * ((1 - u) * slope(up) + u * slope(down)) / equal
        out[at : at + 32] = fits & (rise >= more * (1 - u) * slope(up) / chance(up) + less * u * slope(down) / chance(down))
    return out


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairs' intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    owner, column = owner[shared], np.cumsum(np.diff(column[shared], prepend=-1) > 0) - 1
    common = np.diag([float(len(s)) for s in sets])
    off = np.zeros_like(common)
    for first in range(0, column[-1] + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((len(sets), 4096), "float32")
        holds[owner[a:b], column[a:b] - first] = 1
        off += holds @ holds.T
    np.fill_diagonal(off, 0)
    return common + off


def spanning_links(ids: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a block whose similarity reaches ``percent``, one per set at most."""
    sizes = np.array([len(s) for s in sets])
    near = may_reach(sketches, sizes, percent / 100 - MARGIN)
    np.fill_diagonal(near, False)
    left = np.flatnonzero(near.any(axis=1))
    if not len(left):
        return []
    common = common_sizes([sets[i] for i in left])
    union = sizes[left, None] + sizes[left] - common
    linked = 100 * common >= percent * union
    links, open_ = [], np.ones(len(left), bool)
    for root in range(len(left)):
        if not open_[root]:
            continue
        open_[root], reached = False, [root]
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & open_)
            open_[new] = False
            reached.extend(new)
            links += [(int(ids[left[i]]), int(ids[left[root]])) for i in new]
    return links


def _sketches(docs: DataFrame, words: int, with_set: bool) -> DataFrame:
    """Per row: doc_id, n_shingles, two checksums of the set, its registers, and the set itself if asked for."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").to_numpy()
            cuts = np.cumsum([len(t) for t in texts]) // TOGETHER
            for cut in np.unique(cuts):
                rows = batch[cuts == cut]
                sets = shingle_sets(list(texts[cuts == cut]), words)
                out = rows.drop(columns="text").assign(
                    n_shingles=[len(s) for s in sets],
                    check_a=np.array([s.sum(dtype="uint64") for s in sets], "uint64").view("int64"),
                    check_b=np.array([_mix(s * _STEP).sum(dtype="uint64") for s in sets], "uint64").view("int64"),
                    registers=[registers(s).tobytes() for s in sets],
                )
                yield out.assign(shingles=[s.tobytes() for s in sets]) if with_set else out

    schema = docs.drop("text").schema.simpleString()[7:-1].replace(":", " ") + ", n_shingles long, check_a long, check_b long, registers binary"
    return docs.mapInPandas(sketched, schema + ", shingles binary" * with_set)


def neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Sets that share a bucket, directly or through others, as (doc_id, near, size)."""
    bucket = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS)))))
    rows = sketches.select("doc_id", bucket.alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last").drop("last")
    near = connected_components(rows.join(shared, "bucket").select("doc_id", "first"))
    sizes = near.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("size"))
    near = near.select("node", "root").union(sizes.select("root", "root"))
    return near.join(sizes, "root").select(F.col("node").alias("doc_id"), F.col("root").alias("near"), "size")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the group's
    smallest id) and kept (true for that one row).  Texts without words, and rows without
    id, are groups of their own.  Rows that share an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(_sketches(docs, words, with_set=False))
    same = ["check_a", "check_b", "n_shingles"]
    classes = checkpointed(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")))
    ones = sketches.join(classes.select(F.col("class_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    near = checkpointed(neighbourhoods(ones))

    # Small neighbourhoods share a group of rows; large ones are cut into blocks, and every two blocks meet once.
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.col("near").alias("deal"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    small = F.array(F.struct(F.pmod(F.xxhash64("near"), F.lit(1 + near.count() // DEALT)).alias("deal"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
    sets = _sketches(docs.join(near, "doc_id"), words, with_set=True)
    dealt = sets.withColumn("meeting", F.explode(F.when(F.col("size") <= BLOCK, small).otherwise(meetings))).select("doc_id", "near", "registers", "shingles", "meeting.*")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, part in rows.groupby("near"):
            sketch = np.frombuffer(b"".join(part["registers"]), "uint16").reshape(-1, REGISTERS)
            links += spanning_links(part["doc_id"].to_numpy(), sketch, [np.frombuffer(s, "uint64") for s in part["shingles"]], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    groups = connected_components(dealt.groupBy("deal", "i", "j").applyInPandas(compared, "a long, b long"))
    classed = sketches.join(classes, same, "left").join(groups.select(F.col("node").alias("class_id"), "root"), "class_id", "left")
    component = F.coalesce("root", "class_id", "doc_id")
    return classed.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

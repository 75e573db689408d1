"""Mixing sources to target weights by temperature.

A source's weight is its token share to the power of an exponent between 0 (all alike)
and 1 (as they are).  The exponent is the flattest that keeps to a repetition limit, or
the steepest that reaches an entropy.  The weights are realised by block permutations:
each pass over a source takes its blocks of documents in a new order, and the last pass
stops when the source's token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256
#: Rows of the block plan that may be sent to every task; a larger plan is joined by a shuffle.
MOST_BROADCAST = 500_000


def words(text: Column) -> Column:
    """Tokens of a text, counted as its spaces and line breaks plus one; 0 for an empty or null text."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text == "", 0).otherwise(1 + F.length(text) - F.length(F.translate(text, " \n", ""))).cast("long")


def tempered(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights: token shares to the power of ``exponent``; a source without tokens gets none."""
    most = max(tokens.values(), default=0)
    raised = {s: (n / most) ** exponent if n else 0.0 for s, n in tokens.items()}
    total = sum(raised.values())
    return {s: x / total if total else 0.0 for s, x in raised.items()}


def _bisect(fits, steps: int = 60) -> float:
    """The smallest exponent in 0..1 that fits, for a condition that holds from some exponent on."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def repetition_exponent(tokens: dict[str, int], most_passes: float) -> float:
    """Flattest weights under which no source is passed over more than ``most_passes`` times as often as another."""
    sizes = [n for n in tokens.values() if n]
    return _bisect(lambda e: not sizes or (max(sizes) / min(sizes)) ** (1 - e) <= most_passes)


def entropy_exponent(tokens: dict[str, int], least_entropy: float) -> float:
    """Weights nearest to the token shares whose entropy (in nats) reaches ``least_entropy``; flat if none does."""
    entropy = lambda e: -sum(w * math.log(w) for w in tempered(tokens, e).values() if w)
    return 1 - _bisect(lambda e: entropy(1 - e) >= least_entropy) if entropy(0) >= least_entropy else 0.0


def mix(docs: DataFrame, most_passes: float = 2.0, least_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources have tempered weights; every document stays.

    The budget is the smallest that passes over every source at least once, so smaller
    sources are repeated and none is cut.  Adds mix_pass (0 for the first copy) and
    mix_order: sorted by it, any stretch of the result has about the target weights.
    A null source counts as one source named by the empty string.  Needs doc_id, source
    and text; other columns are carried along.  The totals per source are held by the
    driver, so sources should be names (thousands), not pages.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")
    blocks = docs.groupBy(source.alias("mix_source"), block.alias("mix_block")).agg(F.sum(words(F.col("text"))).alias("mix_tokens")).toPandas()
    tokens = {s: int(n) for s, n in blocks.groupby("mix_source")["mix_tokens"].sum().items()}
    exponent = repetition_exponent(tokens, most_passes) if least_entropy is None else entropy_exponent(tokens, least_entropy)
    weights = tempered(tokens, exponent)
    budget = max((n / weights[s] for s, n in tokens.items() if n), default=0.0)

    spark = docs.sparkSession
    passes = [(s, n, weights[s] * budget if n else 0.0, max(1.0, weights[s] * budget / n) if n else 1.0) for s, n in tokens.items()]
    sources = spark.createDataFrame(passes, "mix_source string, mix_total long, mix_budget double, mix_passes double")
    plan = spark.createDataFrame(blocks, "mix_source string, mix_block int, mix_tokens long").join(F.broadcast(sources), "mix_source")
    plan = plan.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("mix_passes") - 1e-9).cast("int") - 1)))
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_source", "mix_pass", "mix_block"), "mix_block")
    before = F.col("mix_pass") * F.col("mix_total") + F.sum("mix_tokens").over(order) - F.col("mix_tokens")
    # A block goes in when at least half of it fits the budget; the first pass is whole.
    plan = plan.withColumn("mix_before", before).where((F.col("mix_pass") == 0) | (F.col("mix_before") + F.col("mix_tokens") / 2 <= F.col("mix_budget")))
    plan = plan.select("mix_source", "mix_block", "mix_pass", "mix_before", "mix_tokens", "mix_budget")
    if sum(math.ceil(p) for *_, p in passes) * BLOCKS <= MOST_BROADCAST:
        plan = F.broadcast(plan)
    place = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "mix_pass"), F.lit(1_000_003)) / 1_000_003
    mixed = docs.withColumns({"mix_source": source, "mix_block": block}).join(plan, ["mix_source", "mix_block"])
    mixed = mixed.withColumn("mix_order", (F.col("mix_before") + place * F.col("mix_tokens")) / F.greatest("mix_budget", F.lit(1.0)))
    return mixed.select(*docs.columns, "mix_pass", "mix_order")

"""Mix sources by temperature, using DataFrame functions only.

A source with a share `p` of the tokens gets a weight in proportion to `p ** exponent`. An exponent of 1 keeps the
natural mix; 0 weighs all sources alike, which repeats the small ones most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.rows import pack_row, unpack_row
from gridflow.operators.joins import lookup
from gridflow.session import materialize_as_table

# One job evaluates every midpoint that this many halvings of the interval could ask for.
_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 4


def word_count(text: Column | str = "text") -> Column:
    """The number of words between white space; 0 for a null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+")))


def mix_sources(
    docs: DataFrame,
    budget: float = 1.0,
    entropy: float = 0.98,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Draw `budget` times the corpus's tokens, each `source` by the weight that `find_exponent` leads to.

    A source's documents are hashed into blocks. Each epoch goes through the blocks in a new random order, until the
    source's budget is spent; a document is drawn if its middle lies within the budget. So every source is within
    half a document of its budget, and the documents of one source are drawn equally often, give or take one. There
    are as many blocks as documents in a block, so no task orders more than the square root of a source.

    The result has a row per draw: the columns of `docs`, then these, which replace any of the same name:
    `n_tokens`, the `exponent`, the source's `weight`, `epoch` (from 0), and `progress`, the share of the source's
    budget spent before this draw. Sorting by `progress` interleaves the sources evenly.

    `tokens` defaults to `word_count`. Documents without tokens are never drawn, null is a source like any other,
    repeated rows count as separate documents, and an empty table stays empty.
    """
    draws = _draw_samples(docs, budget, entropy, max_epochs, tokens, seed)
    return unpack_row(draws, "n_tokens", "exponent", "weight", "epoch", "progress")


def sample_sources(
    docs: DataFrame,
    budget: float,
    entropy: float = 0.98,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The rows of `docs`, unchanged, that `mix_sources` draws if no document may come twice."""
    return unpack_row(_draw_samples(docs, budget, entropy, 1.0, tokens, seed))


def _draw_samples(
    docs: DataFrame,
    budget: float,
    entropy: float,
    max_epochs: float,
    tokens: Column | None,
    seed: int,
) -> DataFrame:
    if not 0 < budget <= max_epochs or not 0 <= entropy <= 1:
        raise ValueError(
            "The budget must be positive and within max_epochs, and the entropy from 0 to 1."
        )
    working = (
        F.to_json(F.struct("source")).alias("source_key"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("lot"),
        F.zeroifnull(word_count() if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens"),
    )
    counted = materialize_as_table(docs.select(*working)).filter(F.col("n_tokens") > 0)
    sources = _compute_source_budgets(counted, budget, entropy, max_epochs)

    def in_blocks(rows: DataFrame) -> DataFrame:
        return lookup(rows, sources, "source_key", "inner").withColumn(
            "block", F.pmod("lot", "blocks")
        )

    block = ["source_key", "block"]
    placed = in_blocks(pack_row(docs, *working)).withColumn(
        "within", _exclusive_running_sum("n_tokens", block, F.col("lot"))
    )
    position = F.col("block_start") + F.col("within")
    drawn = placed.join(_permute_blocks(in_blocks(counted), seed), block).filter(
        (F.col("n_tokens") > 0) & (position + F.col("n_tokens") / 2 < F.col("budget"))
    )
    return drawn.withColumn("progress", position / F.col("budget"))


def find_exponent(shares: DataFrame, entropy: float, max_boost: float) -> float:
    """Bisect for the exponent at which the sources' weights have `entropy` times the greatest possible entropy.

    The exponent is raised where a source would else get more than `max_boost` times its `share`, and is 1 if the
    natural mix is even enough. Entropy and boost both fall as the exponent rises, so there is one crossing.
    """
    low, width = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        width /= 2**_HALVINGS_PER_JOB
        log_power = (low + width * F.col("step")) * F.log("share")
        total = F.sum(F.exp(log_power))
        reached = F.log(total) - F.sum(F.exp(log_power) * log_power) / total
        boost = F.max(F.exp(log_power) / F.col("share")) / total
        midpoints = (
            shares.withColumn(
                "step", F.explode(F.sequence(F.lit(1), F.lit(2**_HALVINGS_PER_JOB - 1)))
            )
            .groupBy("step")
            .agg(
                (
                    (reached >= entropy * F.log(F.count("*"))) | (boost > max_boost)
                ).alias("too_flat")
            )
        )
        low += width * midpoints.filter("too_flat").count()
    return low + width


def _compute_source_budgets(
    counted: DataFrame, budget: float, entropy: float, max_epochs: float
) -> DataFrame:
    """Per source its `source_tokens`, number of `blocks`, `exponent`, normalised `weight` and token `budget`."""
    sources = materialize_as_table(
        counted.groupBy("source_key").agg(
            F.sum("n_tokens").alias("source_tokens"),
            F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
        )
    )
    total = sources.agg(F.sum("source_tokens")).first()[0] or math.nan
    share = F.col("source_tokens") / total
    exponent = F.lit(
        find_exponent(
            sources.select(share.alias("share")), entropy, max_epochs / budget
        )
    )
    weight = share**exponent / F.lit(sources.agg(F.sum(share**exponent)).first()[0])
    planned = {
        "exponent": exponent,
        "weight": weight,
        "budget": weight * (budget * total),
    }
    return materialize_as_table(sources.withColumns(planned))


def _permute_blocks(counted: DataFrame, seed: int) -> DataFrame:
    """`source_key, block, epoch, block_start` for each time that a block starts within its source's budget."""
    last_epoch = F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    order = F.xxhash64("source_key", "epoch", F.lit(seed), "block")
    start = F.col("epoch") * F.col("source_tokens") + _exclusive_running_sum(
        "block_tokens", ["source_key", "epoch"], order
    )
    return (
        counted.groupBy("source_key", "block", "source_tokens", "budget")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("block_start", start)
        .filter(F.col("block_start") < F.col("budget"))
        .select("source_key", "block", "epoch", "block_start")
    )


def _exclusive_running_sum(amount: str, within: list[str], order: Column) -> Column:
    so_far = (
        Window.partitionBy(*within)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(so_far) - F.col(amount)

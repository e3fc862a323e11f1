"""Temperature mixing of a corpus's sources, in DataFrame functions alone.

A source with the share p of all tokens gets a weight proportional to p ** exponent. Its documents are hashed into
blocks, every epoch visits the blocks in a new order, and the last epoch stops at the source's token budget. As the
order is given by hashes, the stopping point is one pair of hashes per source, and a document can tell how often it
is drawn without being shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from basinflow.functions.columns import as_column
from basinflow.llm.tables import row_salt
from basinflow.operators.joins import lookup_join
from basinflow.operators.ranking import rank_within_groups
from basinflow.storage import materialize

ADDED_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "block", "position")

# One job weighs all the midpoints that this many halvings of the interval could ask for.
_BISECTION_STEPS_PER_JOB = 8
_BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should be like.

    The weights are flattened until their entropy reaches `target_entropy`, given as a share of the entropy of equal
    weights, or until the smallest source would be repeated more than `max_epochs` times, whichever comes first.
    `token_budget` is the size of the mix, by default that of the corpus. It is lowered to `max_epochs` times the
    corpus if it asks for more. `n_blocks` is the number of blocks of every source, by default the square root of its
    rows; `restore_positions` needs it stated.
    """

    target_entropy: float = 0.999
    max_epochs: float = 2.0
    token_budget: int | None = None
    seed: int = 0
    n_blocks: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or self.max_epochs <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "target_entropy must be from 0 to 1, max_epochs positive and token_budget not negative"
            )
        if self.n_blocks is not None and self.n_blocks < 1:
            raise ValueError("n_blocks must be positive")


def count_words(text: Column | str) -> Column:
    """The number of runs of anything but ASCII white space."""
    return regexp_count(as_column(text).cast("string"), lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | str | None = None,
) -> DataFrame:
    """Draw rows of (`doc_id`, `text`, `source`) so that each source fills its budget: a row per draw.

    `tokens` gives a document's length, by default its words. A source falls short of its budget by less than one
    document, and its documents are drawn equally often, give or take one. The result has the columns of `docs` and
    the `ADDED_COLUMNS`, which replace any of the same name. Sorting by `position`, from 0 to 1, interleaves the
    sources' permuted blocks evenly.

    A null source is a source of its own, and a null id an id like any other. A null or empty text has no tokens and
    is drawn with its block; a source without any tokens is left out. A text is never cut. Repeated rows all count,
    and are drawn together. Order follows from hashes, so ties and partitioning do not matter. No rows give no rows.
    """
    others = [
        col("row")[name].alias(name) for name in docs.drop(*ADDED_COLUMNS).columns
    ]
    return _sample_rows(docs, mixture, tokens).select(*others, *ADDED_COLUMNS)


def mix_rows(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | str | None = None,
) -> DataFrame:
    """The rows that `mix_sources` draws, with exactly the columns of `docs`."""
    return _sample_rows(docs, mixture, tokens).select("row.*")


def restore_positions(
    drawn: DataFrame, mixture: MixtureConfig, *columns: Column | str
) -> DataFrame:
    """Select `columns` of the rows that `mix_rows` drew, and give each row its `position` in the mix again.

    So a stored mix needs neither a further column nor a sort of its texts. The n-th copy of a document belongs to the
    n-th epoch, and hashes tell its block and that block's turn. If the mix was made of distinct rows, every source
    gets exactly its order back, stretched to end at 1. Rows that were repeated before it count as further epochs.

    Nulls and empty texts are values like any other, a selected `position` is replaced, and no rows give no rows.
    """
    if mixture.n_blocks is None:
        raise ValueError(
            "The order can be restored only of a mixture that states its n_blocks"
        )
    keyed = materialize(
        drawn.select(struct(*columns).alias("row"), *_keys(mixture.seed)), "draws"
    )
    placed = keyed.withColumn("place", row_salt(keyed, "doc_key"))
    timed = materialize(
        rank_within_groups(placed, ["source_key", "doc_key"], "place", "copy")
        .withColumns(
            {
                "epoch": expr("int(copy - 1)"),
                "block": pmod("doc_key", lit(mixture.n_blocks)),
            }
        )
        .select(
            "row",
            "source_key",
            "place",
            (col("epoch") + _block_key("epoch", mixture.seed)).alias("epochs"),
        ),
        "timed-draws",
    )
    ends = timed.groupBy("source_key").agg(F.max("epochs").alias("all_epochs"))
    selected = [
        col("row")[name].alias(name)
        for name in keyed.select("row.*").drop("position").columns
    ]
    joined = lookup_join(timed, ends, ["source_key"], spread_by="place")
    return joined.select(*selected, expr("epochs / all_epochs AS position"))


def _keys(seed: int) -> list[Column]:
    return [
        expr("coalesce('=' || string(source), '') AS source_key"),
        xxhash64(lit(seed), "doc_id", "text").alias("doc_key"),
    ]


def _sample_rows(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | str | None
) -> DataFrame:
    length = count_words("text") if tokens is None else as_column(tokens)
    rows = docs.select(
        struct("*").alias("row"),
        *_keys(mixture.seed),
        greatest(length.cast("long"), lit(0)).alias("n_tokens"),
        row_salt(docs, "doc_id", "text").alias("salt"),
    )
    lengths = materialize(rows.drop("row"), "lengths")
    plan = _with_epoch_cutoffs(
        _compute_source_budgets(lengths, mixture), lengths, mixture.seed
    )
    return (
        _join_sources(rows, plan)
        .withColumn("epoch", expr("explode(sequence(0, full_epochs))"))
        .withColumn("block_key", _block_key("epoch", mixture.seed))
        .where(
            "epoch < full_epochs OR block_key < last_block OR block_key = last_block AND doc_key <= last_doc"
        )
        .withColumn(
            "position",
            expr("(epoch + block_key) / (full_epochs + coalesce(last_block, 0))"),
        )
    )


def solve_exponent(shares: DataFrame, target_entropy: float, max_boost: float) -> float:
    """Bisect for the least exponent up to 1 at which the weights overshoot neither limit.

    `shares` has a positive `share` per source, and stays on the cluster, as there may be any number of sources. A
    source's boost is its weight over its share. Entropy and the greatest boost both fall as the exponent rises.
    """
    n_steps = 2**_BISECTION_STEPS_PER_JOB
    low, width = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        width /= n_steps
        trials = (
            shares.select(
                "share", explode(sequence(lit(1), lit(n_steps - 1))).alias("step")
            )
            .withColumn("raised", F.pow("share", low + col("step") * width))
            .groupBy("step")
            .agg(
                expr(
                    "ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised) AS entropy"
                ),
                expr("max(raised / share) / sum(raised) AS boost"),
                expr("count(*) AS n_sources"),
            )
        )
        low += width * bisect_left(
            sorted(trials.collect()),
            True,
            key=lambda trial: trial.entropy
            <= target_entropy * math.log(trial.n_sources)
            and trial.boost <= max_boost,
        )
    return low + width


def _compute_source_budgets(lengths: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each source's weight, its number of blocks and of whole epochs, and the tokens left for a last one."""
    totals = lengths.groupBy("source_key").agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("n_docs")
    )
    totals = materialize(totals.where("tokens > 0"), "sources")
    (corpus,) = totals.selectExpr("coalesce(sum(tokens), 1)").first()
    budget = min(
        corpus if mixture.token_budget is None else mixture.token_budget,
        mixture.max_epochs * corpus,
    )
    shares = totals.withColumn("share", col("tokens") / corpus)
    exponent = solve_exponent(
        shares, mixture.target_entropy, mixture.max_epochs * corpus / max(budget, 1)
    )
    (scale,) = shares.select(F.sum(F.pow("share", exponent))).first()
    allowed = least(
        F.round(col("weight") * budget), col("tokens") * float(mixture.max_epochs)
    ).cast("long")
    # The square root keeps both a block's documents and a source's blocks few, however large the source.
    n_blocks = mixture.n_blocks or "ceil(sqrt(n_docs))"
    budgets = (
        shares.withColumns(
            {
                "exponent": lit(exponent),
                "weight": F.pow("share", exponent) / (scale or 1.0),
            }
        )
        .withColumn("budget", allowed)
        .selectExpr(
            "source_key",
            "exponent",
            "weight",
            f"{n_blocks} AS n_blocks",
            "int(budget div tokens) AS full_epochs",
            "budget % tokens AS remainder",
        )
    )
    return materialize(budgets, "budgets")


def _with_epoch_cutoffs(budgets: DataFrame, lengths: DataFrame, seed: int) -> DataFrame:
    """Add the keys of the block, and of the document in it, at which each source's unfinished epoch ends."""
    in_last_epoch = _join_sources(lengths, budgets.where("remainder > 0"))
    in_last_epoch = in_last_epoch.withColumn(
        "last_block", _block_key("full_epochs", seed)
    )
    so_far = F.sum("tokens").over(
        Window.partitionBy("source_key").orderBy("last_block")
    )
    last_blocks = materialize(
        in_last_epoch.groupBy("source_key", "remainder", "last_block")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("room", col("remainder") - so_far + col("tokens"))
        .where("room > 0 AND room <= tokens")
        .select("source_key", "last_block", "room"),
        "last-blocks",
    )
    last_docs = (
        lookup_join(
            in_last_epoch, last_blocks, ["source_key", "last_block"], spread_by="salt"
        )
        .groupBy("source_key", "room", "doc_key")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "filled",
            F.sum("tokens").over(Window.partitionBy("source_key").orderBy("doc_key")),
        )
        .where("filled <= room")
        .groupBy("source_key")
        .agg(F.max("doc_key").alias("last_doc"))
    )
    plan = budgets.join(last_blocks.drop("room"), "source_key", "left").join(
        last_docs, "source_key", "left"
    )
    return materialize(plan, "mixing-plan")


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    joined = lookup_join(rows, sources, ["source_key"], spread_by="salt")
    return joined.withColumn("block", expr("pmod(doc_key, n_blocks)"))


def _block_key(epoch: str, seed: int) -> Column:
    """A number in (0, 1] by which the blocks of one source and epoch are permuted."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), "source_key", epoch, "block"), 12) + 1
    ) / 2**52

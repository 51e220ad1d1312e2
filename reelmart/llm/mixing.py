"""Mixing sources to target weights by entropy balancing.

Of all ways to repeat or leave out documents that give each source its target of tokens, entropy
balancing picks the one closest to taking everything once. Its convex dual has one variable per
source, the *tilt*, and a document is taken at the rate ``min(max_copies, exp(tilt * size))``. Long
documents therefore make up for most of a source's shortfall or surplus.

The solver and the rounding work on counts of documents by source and size. Those are combined
before their shuffle, so it does not matter how much of the corpus one source holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelmart.llm.columns import sanitize_text, word_count
from reelmart.llm.lookups import look_up
from reelmart.sources.scratch import materialize

# The solver collects and broadcasts a few numbers for each source.
MAX_SOURCES = 1_000_000

# The documents of one source and size are dealt into this many lots, each rounded as a whole.
NUM_HASH_BUCKETS = 32

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200

WeightFunction = Callable[[list[str | None]], Sequence[float]]


def allocate_with_caps(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Share a total by weight. What exceeds a limit is shared among the rest, until none does."""
    is_full = np.zeros(len(weights), bool)
    while True:
        open_weight = weights[~is_full].sum()
        left = total - limits[is_full].sum()
        shares = np.where(is_full, limits, left * weights / (open_weight or 1))
        if not (shares > limits).any():
            return shares
        is_full |= shares > limits


def _with_source_values(
    rows: DataFrame, sources: pa.Table, **values: np.ndarray
) -> DataFrame:
    known = rows.sparkSession.createDataFrame(
        pa.table({"known": sources["source"], **values})
    )
    return rows.join(broadcast(known), col("source").eqNullSafe(col("known"))).drop(
        "known"
    )


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _source_totals(lots: DataFrame) -> pa.Table:
    totals = lots.groupBy("source").agg(
        expr("sum(docs * size) AS tokens"),
        expr("coalesce(min(nullif(size, 0)), 1) AS shortest"),
        expr("greatest(max(size), 1) AS longest"),
        expr("(1 + sum(double(docs) * size * size)) / (1 + sum(docs * size)) AS usual"),
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return sources.sort_by("source")


def _solve_tilts(
    lots: DataFrame, sources: pa.Table, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Newton's method on the dual: each iteration sums its gradient and Hessian over the cluster.

    A document has one source, so the Hessian is diagonal. Steps are taken on the logarithm of the
    tokens, which is nearly linear in the tilt, and give way to bisection if they leave the bracket
    or fail to shrink it.
    """
    tokens, shortest, longest, usual = (
        column.to_numpy() for column in sources.columns[1:]
    )
    is_free = (targets > 0) & (targets < max_copies * tokens)
    growth = np.log(np.where(is_free, targets / np.maximum(tokens, 1), 1))
    low, high = np.sort([growth / shortest, growth / longest], axis=0)
    all_or_nothing = np.where(targets > 0, math.log(max_copies) + 1, -1000.0)
    tilts = np.where(is_free, growth / usual, all_or_nothing)
    for iteration in range(_MAX_ITERATIONS):
        rated = _with_source_values(lots, sources, tilt=tilts).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        sums = rated.groupBy("source").agg(
            expr("sum(rate * docs * size) AS taken"),
            expr(
                f"sum(if(rate < {max_copies}, rate * docs * size * size, 0)) AS hessian"
            ),
        )
        taken, hessian = (
            x.to_numpy() for x in sums.toArrow().sort_by("source").columns[1:]
        )
        is_off = is_free & (
            np.abs(taken - targets) > np.maximum(0.5, _TOLERANCE * targets)
        )
        if not is_off.any():
            return tilts
        low = np.where(taken < targets, tilts, low)
        high = np.where(taken > targets, tilts, high)
        with np.errstate(all="ignore"):
            stepped = tilts - np.log(taken / targets) * taken / hessian
        is_trusted = (
            (low < stepped) & (stepped < high) & (iteration < 10 or iteration % 2 == 0)
        )
        middle = np.sign(growth) * np.sqrt(np.abs(low * high))
        tilts = np.where(is_off, np.where(is_trusted, stepped, middle), tilts)
    raise RuntimeError("the tilts did not converge")


def _round_source_rates(lots: pa.Table) -> pa.Table:
    """Choose the lots of one source whose rate is rounded up, as a bit mask for each size.

    The heaviest lots go first, and each makes up for the tokens that those before it gained or
    lost. A source of ``t`` tokens has at most ``sqrt(2 * t)`` sizes, however many its documents.
    """
    size, lot, docs, rate = (
        lots[name].to_numpy() for name in ("size", "lot", "docs", "rate")
    )
    tokens, fraction = size * docs, rate % 1
    order = np.lexsort((lot, size, -tokens))
    masks: dict[int, int] = {}
    owed = 0.0
    for at in order[fraction[order] > 0]:
        owed += fraction[at] * tokens[at]
        if owed >= tokens[at] / 2:
            owed -= tokens[at]
            masks[size[at]] = masks.get(size[at], 0) | 1 << int(lot[at])
    columns = [lots["source_no"][: len(masks)], list(masks), list(masks.values())]
    return pa.table(
        columns, pa.schema(dict.fromkeys(("source_no", "size", "raised"), pa.int64()))
    )


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each row bring every source close to its target.

    ``weigh`` gets the sources in code point order, null last, and returns their weights. They
    share ``budget`` times the sum of all sizes, but none gets more than ``max_copies`` times its
    own. The ``size`` of a row is by default its number of words.

    Returns each row as a struct ``document`` with its ``size``, ``source_size``, ``target``,
    ``rate`` and ``copies``, which is the rate rounded up or down. The result depends only on the
    rows and the seed. A null source is a source. Null and empty texts have size 0 and are taken
    once; long texts are counted whole. Rows with the same id, source and size, such as repeated
    rows, all count and get the same number of copies; null ids count as equal. No rows give none.
    """
    size = word_count(sanitize_text()) if size is None else size
    sized = docs.select(
        struct("*").alias("document"),
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        pmod(xxhash64(lit(seed), "doc_id"), lit(NUM_HASH_BUCKETS)).alias("lot"),
    )
    lots = materialize(
        sized.groupBy("source", "size", "lot").agg(count("*").alias("docs"))
    )
    sources = _source_totals(lots)
    tokens = sources["tokens"].to_numpy()
    weights = np.array(weigh(sources["source"].to_pylist()), float)
    if (
        weights.shape != tokens.shape
        or not (np.isfinite(weights) & (weights >= 0)).all()
    ):
        raise ValueError("every source needs one finite weight of at least 0")
    targets = allocate_with_caps(
        budget * tokens.sum(), weights, tokens * float(max_copies)
    )
    solved = {
        "source_no": np.arange(len(sources)),
        "source_size": tokens,
        "target": targets,
        "tilt": _solve_tilts(lots, sources, targets, max_copies),
    }

    def rated(rows: DataFrame) -> DataFrame:
        return _with_source_values(rows, sources, **solved).withColumn(
            "rate", _sampling_rate(max_copies)
        )

    by_source = (
        rated(lots)
        .select("source_no", "size", "lot", "docs", "rate")
        .groupBy("source_no")
    )
    raised = by_source.applyInArrow(
        _round_source_rates, "source_no long, size long, raised long"
    )
    return look_up(
        rated(sized), materialize(raised), ["size", "source_no"], "left"
    ).selectExpr(
        "document",
        "size",
        "source_size",
        "target",
        "rate",
        "int(floor(rate) + bit_get(coalesce(raised, 0), int(lot))) AS copies",
    )


def repeat_documents(mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row given to :func:`mix_sources`, as often as it is taken."""
    return mix.select(inline(array_repeat("document", col("copies"))))

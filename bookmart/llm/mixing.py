"""Resample sources to target word counts using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies. The rates minimise relative
entropy from a baseline of 1, subject to each source meeting its word target and no rate exceeding
a cap. The solution is an exponential tilt, rate = min(cap, exp(tilt * size)), with one tilt per
source that minimises the convex dual. Rates therefore deviate more from 1 for longer documents.

All steps are DataFrame operations. Newton's method and rounding run on strata (document counts
grouped by source and size), so even a very large source reduces to a small number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from bookmart.llm.rows import row_key, join_documents
from bookmart.llm.text import WORD_PATTERN
from bookmart.operators.joins import lookup, semi_join
from bookmart.operators.timeline import with_global_row_number
from bookmart.scratch import Materializer, materialize, workspace

# Broadcast the strata table up to this in-memory size to avoid shuffling the document text.
BROADCAST_BYTES = 128 * 2**20

_MAX_NEWTON_STEPS = 100
_REPAIR_PASSES = 3

# Convergence tolerance: the maximum difference between a source's expected and target word counts.
_TOLERANCE = "greatest(0.5D, 1e-5 * target)"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` round-robin, in code-point order with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weights = array(*[lit(float(weight)) for weight in weight_cycle])
    index = expr(f"int((number - 1) % {len(weight_cycle)})")
    return sources.select("source", weights[index].alias("weight"))


def plan_mixture(
    docs: DataFrame, weights: DataFrame, *, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies`.

    `budget` times the total word count is allocated across sources in proportion to `weights`
    (`source`, `weight`). Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed to the other sources. Rounding to integer `copies` changes a source's
    word count by at most half its longest document, and usually by only a few words.

    A null source is treated like any other. Sources without a positive weight, null texts and texts
    with no words get no copies. Duplicate rows each get their own copies. The result is
    deterministic.
    """
    plan = _plan_copies(docs, weights, budget, max_copies)
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, *, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from `plan_mixture`.

    The count is derived by comparing the row's hash with its stratum's cutoff. The text is thus
    joined only to the strata table, and is shuffled only if that table is too large to broadcast.
    """
    cutoffs = materialize(
        _compute_hash_cutoffs(_plan_copies(docs, weights, budget, max_copies))
    )
    sized_docs = _with_doc_size(docs, struct("*").alias("doc"))
    strata = cutoffs.drop("key", "owed")
    row_bytes = "48L + zeroifnull(octet_length(string(source)))"
    if strata.selectExpr(f"zeroifnull(sum({row_bytes}))").first()[0] <= BROADCAST_BYTES:
        strata = broadcast(strata)
    base_copies = lookup(
        sized_docs, strata, ["source", "size"], match_nulls=True
    ).selectExpr("doc", "fewest + int(xxhash64(key) < cut) AS copies")
    boundary_keys = cutoffs.where("owed > 0").selectExpr("key", "owed AS copies")
    extra_copies = join_documents(
        boundary_keys,
        semi_join(sized_docs, boundary_keys, ["key"]).select("doc.*"),
        row_key("source"),
    )
    sampled = base_copies.unionByName(extra_copies.drop("key")).where("copies > 0")
    # Explode in chunks so that a large copy count never builds a large array.
    chunks = sampled.selectExpr(
        "doc", "explode(sequence(copies, 1, -1000)) AS remaining"
    )
    return chunks.selectExpr(
        "doc", "explode(sequence(1, least(remaining, 1000)))"
    ).select("doc.*")


def _with_doc_size(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    return docs.select(row_key("source"), "source", size, passthrough_col)


def _compute_hash_cutoffs(plan: DataFrame) -> DataFrame:
    """Compute each stratum's hash cutoff: rows hashing below `cut` get `fewest` + 1 copies.

    If the cutoff falls among duplicate rows of one `key`, `owed` holds that key's extra copies.
    """
    copies_by_key = plan.groupBy("source", "size", "key").agg(
        expr("min(copies) AS fewest"),
        expr("sum(copies) - count(*) * min(copies) AS owed"),
    )
    boundary = expr("min(struct(fewest, xxhash64(key) AS cut, key, owed)) AS edge")
    return (
        copies_by_key.groupBy("source", "size")
        .agg(boundary)
        .select("source", "size", "edge.*")
    )


def _plan_copies(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and one copy must be allowed"
        )
    with workspace(docs.sparkSession) as store:
        sized_docs = store(
            _with_doc_size(docs, monotonically_increasing_id().alias("row"))
        )
        numbered_docs = with_global_row_number(
            sized_docs, ["source", "size", xxhash64("key"), "row"], "number"
        )
        agg_exprs = expr("count(*) AS docs"), expr("min(number) AS first")
        strata = store(numbered_docs.groupBy("source", "size").agg(*agg_exprs))
        targets = _compute_source_targets(strata, weights, budget, max_copies, store)
        tilts = _solve_tilts(strata, targets, max_copies, store)
        strata = materialize(
            _round_copies(_with_sampling_rate(strata, tilts, max_copies))
        )
    copies = expr("cell_copies DIV docs + int(number - first < cell_copies % docs)")
    return lookup(
        numbered_docs, strata, ["source", "size"], match_nulls=True
    ).withColumn("copies", copies)


def _compute_source_targets(
    strata: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    store: Materializer,
) -> DataFrame:
    """Allocate word targets by water-filling: uncapped sources share the remaining budget by weight."""
    source_sizes = strata.groupBy("source").agg(
        expr("sum(docs * size) AS source_size"),
        expr("double(sum(docs * CAST(size * size AS DECIMAL(19)))) AS squares"),
    )
    source_weights = weights.groupBy("source").agg(
        expr("double(sum(weight)) AS weight")
    )
    weighted = lookup(source_sizes, source_weights, ["source"], match_nulls=True)
    sources = store(weighted.withColumn("weight", expr("greatest(weight, 0D)")))
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = f"{words_per_weight!r}D * weight >= {max_copies} * source_size"
        n_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{float(budget)!r}D * sum(source_size)"
            f" - sum(if({is_capped}, {max_copies} * source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
    target = (
        f"least({words_per_weight!r}D * weight, {max_copies} * source_size) AS target"
    )
    return sources.selectExpr("source", "source_size", "squares", target)


def _solve_tilts(
    strata: DataFrame, targets: DataFrame, max_copies: int, store: Materializer
) -> DataFrame:
    """Solve the dual for all sources at once with Newton's method, one aggregation per iteration.

    The gradient is a source's expected word count minus its target. Sources share no documents, so
    the Hessian is diagonal. A step that would leave the current bracket falls back to bisection. A
    target of zero or at the cap has an infinite tilt and needs no iteration.
    """
    log_ratio = "ln(try_divide(target, source_size))"
    tilts = targets.selectExpr(
        "source",
        "source_size",
        "target",
        "CASE WHEN target = 0 THEN double('-inf')"
        f" WHEN target >= {max_copies} * source_size THEN double('inf')"
        f" ELSE {log_ratio} * source_size / squares END AS tilt",
        f"least({log_ratio}, 0) AS low",
        f"greatest({log_ratio}, 0) AS high",
    )
    state_cols = tilts.columns
    # Decimal sums are order-independent, which keeps the tilts deterministic across runs.
    expected_words = "double(sum(CAST(docs * size * rate AS DECIMAL(38, 6))))"
    curvature_term = f"if(rate < {max_copies}, docs * size * rate * size, 0)"
    newton_tilt = "tilt - try_divide(surplus, curvature)"
    for _ in range(_MAX_NEWTON_STEPS):
        evaluated = (
            _with_sampling_rate(strata, tilts.select(*state_cols), max_copies)
            .groupBy(*state_cols)
            .agg(
                expr(f"{expected_words} - target AS surplus"),
                expr(
                    f"double(sum(CAST({curvature_term} AS DECIMAL(38, 6)))) AS curvature"
                ),
            )
            .withColumns(
                {
                    "is_met": expr(f"abs(surplus) <= {_TOLERANCE}"),
                    "low": expr("if(surplus < 0, tilt, low)"),
                    "high": expr("if(surplus > 0, tilt, high)"),
                }
            )
        )
        next_tilt = f"if({newton_tilt} > low AND {newton_tilt} < high, {newton_tilt}, (low + high) / 2)"
        tilts = store(
            evaluated.withColumn("tilt", expr(f"if(is_met, tilt, {next_tilt})"))
        )
        if not tilts.where("NOT is_met").count():
            return tilts.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(f"The rates did not settle within {_MAX_NEWTON_STEPS} steps")


def _with_sampling_rate(
    strata: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    rate = expr(f"if(size = 0, 0D, least(exp(tilt * size), {max_copies}))")
    return lookup(strata, tilts, ["source"], match_nulls=True).withColumn("rate", rate)


def _round_copies(strata: DataFrame) -> DataFrame:
    """Add an integer `cell_copies` to each stratum by rounding each document's rate up or down.

    Fractional parts are carried from longer documents to shorter ones. Each repair pass then flips
    the rounding of the one document that brings its source closest to the target.
    """
    source_window = Window.partitionBy("source")
    fractions = expr("docs * (rate - floor(rate))")
    running_total = F.sum(fractions).over(source_window.orderBy(desc("size")))
    extra_copies = least(
        floor(running_total + 0.5) - floor(running_total - fractions + 0.5), col("docs")
    )
    strata = strata.withColumn("cell_copies", expr("docs * floor(rate)") + extra_copies)
    step = "bigint(sign(gap))"
    reduces_gap = (
        f"abs(gap - {step} * size) < abs(gap)"
        f" AND cell_copies + {step} BETWEEN docs * floor(rate) AND docs * ceil(rate)"
    )
    candidate = expr(
        f"if({reduces_gap}, struct(abs(gap - {step} * size) AS miss, size), NULL)"
    )
    for _ in range(_REPAIR_PASSES):
        gap = col("target") - F.sum(expr("cell_copies * size")).over(source_window)
        strata = (
            strata.withColumn("gap", gap)
            .withColumn("best", F.min(candidate).over(source_window))
            .withColumn(
                "cell_copies", expr(f"cell_copies + if(size = best.size, {step}, 0)")
            )
        )
    return strata.drop("gap", "best", "tilt")

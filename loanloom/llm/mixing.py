"""Mix sources to target weights with hierarchical token budgets, using only built-in Spark functions.

Documents are grouped into a tree, by default by domain, then language, then source. Each node's budget is divided
among its children by weight, capped at each child's available tokens. Any shortfall is redistributed to siblings, and
moves to another branch only once they are all exhausted too. Each leaf then samples its documents in epochs, each
with a new seeded random order, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    regexp_count,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from loanloom.llm.documents import doc_key, skew_join_totals, unique_column_name
from loanloom.llm.texts import WORD_PATTERN
from loanloom.operators.reshape import prevent_filter_pushdown
from loanloom.runtime import materialize


@dataclass(frozen=True)
class Mixture:
    """Settings for a data mixture.

    Attributes:
        levels: Columns that identify a document's node at each level, from the top down.
        weights: Node weights relative to their siblings, per level. A key is a node's name, or its full path as a
            tuple, which takes precedence. The default weight is 1, and a weight of 0 excludes the node.
        total_tokens: Total token budget. Defaults to the token count of the input documents.
        max_epochs: Maximum number of times a document may be sampled.
        seed: Random seed for the document order in each epoch.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[str, Mapping[str | tuple, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or not set(self.weights) <= set(self.levels):
            raise ValueError("Give at least one level, and weights only for levels.")
        has_negative_weight = any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        )
        if has_negative_weight or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "Weights and the budget can't be negative, and there must be at least one epoch."
            )


def mix_documents(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `epoch` (zero-based), `n_tokens` and `draw`.

    `tokens` gives a document's size and defaults to its word count. Within a leaf, (`epoch`, `draw`) is the sampling
    order. Whole documents of any length are sampled while budget remains, so a leaf overshoots by less than one
    document. If the budget exceeds the tokens available in the whole tree, everything available is returned.

    Documents without tokens, such as null and empty texts, are never sampled. A null level value is a regular node.
    Rows with the same id (or a null id) and the same text tie, and are included or excluded together. The three
    added columns overwrite any of the same name; other columns pass through.
    """
    doc_sizes = _compute_doc_sizes(docs, mixture, tokens)
    plan = _build_sampling_plan(
        doc_sizes, materialize(_allocate_budgets(doc_sizes, mixture)), mixture
    )
    keyed = docs.select(
        struct("*").alias("row"),
        _leaf_key(_path(mixture)).alias("leaf"),
        doc_key().alias("doc_key"),
    )
    sampled = (
        skew_join_totals(keyed, plan, "leaf", spread_by="doc_key")
        .withColumn(
            "once_more",
            coalesce(
                _sampling_hash(mixture, "full_epochs") <= col("last_draw"), lit(False)
            ),
        )
        .withColumn("epochs", expr("full_epochs + int(once_more)"))
        .withColumn(
            "epoch", explode(expr("if(epochs > 0, sequence(0L, epochs - 1), NULL)"))
        )
    )
    temp_col = unique_column_name(docs, "reading")
    rows = sampled.select(
        "row.*",
        struct("epoch", _sampling_hash(mixture, "epoch").alias("draw")).alias(temp_col),
    )
    nonempty_rows = rows.withColumn(
        "n_tokens", prevent_filter_pushdown(_token_count(tokens))
    ).filter("n_tokens > 0")
    return nonempty_rows.withColumns(
        {"epoch": col(temp_col).epoch, "draw": col(temp_col).draw}
    ).drop(temp_col)


def leaf_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's `path`, its total `tokens` and the `budget` that `mix_documents` targets."""
    return _allocate_budgets(_compute_doc_sizes(docs, mixture, tokens), mixture).select(
        "path", "tokens", "budget"
    )


def _compute_doc_sizes(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    doc_sizes = docs.select(
        _path(mixture).alias("path"),
        doc_key().alias("doc_key"),
        _token_count(tokens).alias("tokens"),
    )
    return materialize(doc_sizes.withColumn("leaf", _leaf_key(col("path")))).filter(
        "tokens > 0"
    )


def _allocate_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the token budget top-down through the tree. All intermediate DataFrames have one row per node."""
    depths = range(1, len(mixture.levels) + 1)
    agg_exprs = F.sum("tokens").alias("tokens"), count("*").alias("count")
    leaves = materialize(doc_sizes.groupBy("leaf", "path").agg(*agg_exprs))
    total_budget = (
        F.sum("tokens") if mixture.total_tokens is None else lit(mixture.total_tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth in depths:
        leaves = leaves.filter(_node_weight(mixture, depth) > 0)
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path"))
        nodes = nodes.agg((F.sum("tokens") * mixture.max_epochs).alias("supply"))
        nodes = nodes.withColumns(
            {
                "weight": _node_weight(mixture, depth),
                "parent": F.slice("path", 1, depth - 1),
            }
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split the parent's `budget` among siblings in proportion to weight, capping each at its `supply`.

    Nodes are sorted by ascending supply per weight. Each yields a candidate rate, assuming all preceding nodes are
    exhausted and the rest share the remainder. The true rate is the maximum. Rounding running totals keeps the sum
    exact.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(expr("supply / weight"), "path")
    cumulative_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy(expr("supply / weight").desc(), desc("path"))
    remaining_budget = (
        col("budget") - F.sum("supply").over(cumulative_window) + col("supply")
    )
    return (
        nodes.withColumn("rate", remaining_budget / F.sum("weight").over(desc_window))
        .withColumn(
            "share", least("supply", col("weight") * F.max("rate").over(sibling_window))
        )
        .withColumn(
            "running", F.round(F.sum("share").over(cumulative_window)).cast("long")
        )
        .select(
            "path",
            least(
                "supply", col("running") - lag("running", 1, 0).over(asc_window)
            ).alias("budget"),
        )
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, budgets: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return each leaf's `full_epochs` and `last_draw`, the inclusive hash cutoff for the final partial epoch.

    To avoid sorting a whole leaf, its n sampling hashes are bucketed into about sqrt(n) ranges. The token totals per
    range identify the one in which the budget runs out, and only that range is sorted.
    """
    epochs = budgets.selectExpr(
        "leaf",
        "count",
        "budget DIV tokens AS full_epochs",
        "budget % tokens AS wanted",
        "63 - int(log2(count) / 2) AS range_bits",
    )
    draws = (
        skew_join_totals(doc_sizes.drop("path"), epochs, "leaf", spread_by="doc_key")
        .filter("wanted > 0")
        .withColumn("draw", _sampling_hash(mixture, "full_epochs"))
        .selectExpr(
            "leaf",
            "tokens",
            "wanted",
            "draw",
            "shiftright(draw, range_bits) AS draw_range",
        )
    )
    boundary_draws = draws.drop("wanted").join(
        _find_budget_cutoff(draws, "draw_range"), ["leaf", "draw_range"]
    )
    cutoffs = _find_budget_cutoff(boundary_draws, "draw").selectExpr(
        "leaf", "draw AS last_draw"
    )
    return epochs.select("leaf", "count", "full_epochs").join(cutoffs, "leaf", "left")


def _find_budget_cutoff(draws: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's `order_col` value where cumulative tokens reach `wanted`, and the budget left for it."""
    token_totals = draws.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    cutoffs = token_totals.withColumn("wanted", col("wanted") - prior_tokens).filter(
        "wanted BETWEEN 1 AND tokens"
    )
    return cutoffs.select("leaf", order_col, "wanted")


def _token_count(tokens: Column | None) -> Column:
    return (regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens).cast(
        "long"
    )


def _path(mixture: Mixture) -> Column:
    return array(*(col(level).cast("string") for level in mixture.levels))


def _leaf_key(path: Column) -> Column:
    """Hash the path, converting it to JSON first because `xxhash64` skips nulls."""
    return xxhash64(to_json(path))


def _sampling_hash(mixture: Mixture, epoch_col: str) -> Column:
    return xxhash64(lit(mixture.seed).cast("long"), epoch_col, "doc_key")


def _node_weight(mixture: Mixture, depth: int) -> Column:
    """Return the weight of the node at `depth` (one-based) in `path`."""
    level_weights = mixture.weights.get(mixture.levels[depth - 1], {})
    by_path = [
        (lit(list(key)), weight)
        for key, weight in level_weights.items()
        if isinstance(key, tuple)
    ]
    by_name = [
        (lit([key]), weight)
        for key, weight in level_weights.items()
        if not isinstance(key, tuple)
    ]

    def lookup_weight(entries: list, key: Column) -> Column:
        map_args = [
            arg
            for names, weight in entries
            for arg in (names.cast("array<string>"), lit(float(weight)))
        ]
        return try_element_at(create_map(*map_args), key) if map_args else lit(None)

    path = F.slice("path", 1, depth)
    name = F.slice("path", depth, 1)
    return coalesce(
        lookup_weight(by_path, path), lookup_weight(by_name, name), lit(1.0)
    )

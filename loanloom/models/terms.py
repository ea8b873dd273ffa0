"""Turning raw features into the terms of an additive model, using statistics of the training rows only.

Every term is about 0 for a typical customer, and 0 for a missing value. A coefficient times its term is then the
feature's effect on the log odds, compared with such a customer. Terms have comparable sizes, so one penalty suits all.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    when,
)

from loanloom.functions.fragments import literal, quoted
from loanloom.operators.reshape import union_all

# A yes-or-no term is scaled as if an eighth of the rows said yes. Scaling a rare one by its own spread would
# spare it the penalty that its few rows call for.
INDICATOR_SCALE = 3

# The name under which the rows themselves are counted.
_ROW_COUNT_KEY = ""


@dataclass(frozen=True)
class Features:
    """The columns that a model may use.

    Attributes:
        numbers: Numeric columns.
        categories: Text columns.
        long_tailed: Those of `numbers` that count on a logarithmic scale, such as money.
        named_categories: This many of a column's commonest categories get a term each.
        hashed_categories: All its other categories are hashed into this many further terms.
    """

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    long_tailed: Sequence[str] = ()
    named_categories: int = 20
    hashed_categories: int = 8


@dataclass(frozen=True)
class NumericEncoding:
    """How a number acts on the log odds.

    Attributes:
        tail_share: It acts along a line, clipped at this share of each tail since silver keeps placeholders like
            -999. If that would hide all values on one side of the median, they get a term of their own.
        bands: If above 1, it acts in steps between this many quantile bands instead, as on a points scorecard.
    """

    tail_share: float = 0.02
    bands: int = 1


@dataclass(frozen=True)
class Term:
    """An SQL expression over one feature."""

    feature: str
    expression: str


@dataclass
class Bin:
    """The `rows` with a number from `low` to `high`, with one `category`, or with any other that hashes to `bin`."""

    bin: int
    rows: int
    low: float | None = None
    high: float | None = None
    category: str | None = None


@dataclass(frozen=True)
class FeatureProfile:
    """What `profile_features` found: the number of training rows, and each feature's bins in order."""

    features: Features
    row_count: int
    bins: Mapping[str, list[Bin]]

    def terms(self, shape: NumericEncoding = NumericEncoding()) -> list[Term]:
        expressions = {
            name: self._number_terms(name, shape) for name in self.features.numbers
        }
        expressions |= {
            name: self._category_terms(name) for name in self.features.categories
        }
        return [
            Term(name, each)
            for name, found in expressions.items()
            for each in found or ["0D"]
        ]

    def _number_terms(self, name: str, shape: NumericEncoding) -> list[str]:
        if not self.bins[name]:
            return []
        rows, lows, highs = np.array(
            [(each.rows, each.low, each.high) for each in self.bins[name]]
        ).T
        reached = np.cumsum(rows) / rows.sum()
        value = f"double({quoted(name)})"

        def above(place: int) -> str:
            return _indicator_term_sql(
                f"{value} > {_double_literal(highs[place])}", 1 - reached[place]
            )

        if shape.bands > 1:
            cuts = np.unique(
                np.searchsorted(reached, np.arange(1, shape.bands) / shape.bands)
            )
            return [
                above(place)
                for place in np.unique(np.minimum(cuts, len(rows) - 2))
                if place >= 0
            ]
        first, middle, last = np.searchsorted(
            reached, [shape.tail_share, 0.5, 1 - shape.tail_share]
        )
        edges = np.clip(np.append(lows, highs), lows[first], highs[last])
        terms = [
            _linear_term_sql(
                value,
                lows[middle],
                edges,
                np.tile(rows, 2),
                name in self.features.long_tailed,
            )
        ]
        if 0 < first == middle:
            terms.append(above(middle - 1))
        if middle == last < len(rows) - 1:
            terms.append(above(middle))
        return terms

    def _category_terms(self, name: str) -> list[str]:
        named = [
            literal(each.category)
            for each in self.bins[name]
            if each.category is not None
        ]
        bucket = f"pmod(hash({quoted(name)}), {self.features.hashed_categories})"
        unnamed = f"NOT array_contains(array({', '.join(named)}), {quoted(name)})"

        def condition(category: str | None, number: int) -> str:
            if category is None:
                return f"int({unnamed}) * int({bucket} = {number})"
            return f"{quoted(name)} = {literal(category)}"

        return [
            _indicator_term_sql(
                condition(each.category, each.bin), each.rows / self.row_count
            )
            for each in self.bins[name]
        ]


def profile_features(training: DataFrame, features: Features) -> FeatureProfile:
    """Count all rows into bins in one scan. The bins are bounded in number and don't depend on the order of the rows.

    Numbers fall into logarithmic bins two percent wide, and categories into named and hashed ones.
    """
    return _build_profile(count_feature_bins(training, features), features)


def count_feature_bins(
    rows: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """The `rows` of every `feature` in each numeric `bin` and each `category`, per group of `by`."""
    cells = [
        f"{literal(_ROW_COUNT_KEY)}, 0D, string(NULL)",
        *(
            f"{literal(name)}, double({quoted(name)}), NULL"
            for name in features.numbers
        ),
        *(f"{literal(name)}, NULL, {quoted(name)}" for name in features.categories),
    ]
    return (
        rows.selectExpr(
            *by,
            f"stack({len(cells)}, {', '.join(cells)}) AS (feature, value, category)",
        )
        .filter("abs(value) < double('Infinity') OR category IS NOT NULL")
        .groupBy(
            *by,
            "feature",
            "category",
            expr("floor(50 * signum(value) * log1p(1000 * abs(value))) AS bin"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def profile_from_counts(counts: DataFrame, features: Features) -> FeatureProfile:
    """`profile_features` of the rows behind any groups of `count_features`, without reading those rows again."""
    return _build_profile(
        _aggregate_counts(counts, "feature", "category", "bin"), features
    )


def _build_profile(counts: DataFrame, features: Features) -> FeatureProfile:
    # The rank limit applies before the shuffle too, so no task sees all categories of a column.
    place = row_number().over(
        Window.partitionBy("feature").orderBy(desc("rows"), "category")
    )
    bucket = when(
        col("category").isNotNull(),
        pmod(F.hash("category"), lit(features.hashed_categories)),
    )
    counts = counts.withColumn("bin", coalesce("bin", bucket))
    named = (
        counts.withColumn("place", place)
        .filter(col("place") <= features.named_categories)
        .drop("place")
    )
    binned = _aggregate_counts(counts, "feature", "bin")
    bins = _bins_by_feature(
        union_all([named.filter("category IS NOT NULL"), binned]).collect()
    )
    return FeatureProfile(
        features, sum(each.rows for each in bins[_ROW_COUNT_KEY]), bins
    )


def _aggregate_counts(counts: DataFrame, *keys: str) -> DataFrame:
    totals = (
        F.sum("rows").alias("rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return counts.groupBy(*keys).agg(*totals)


def _bins_by_feature(found: Sequence[Row]) -> dict[str, list[Bin]]:
    """Each feature's named categories, followed by its bins without the rows of those."""
    whole = {
        (row.feature, row.bin): Bin(row.bin, row.rows, row.low, row.high)
        for row in found
        if row.category is None
    }
    bins = defaultdict(list)
    for row in sorted(row for row in found if row.category is not None):
        whole[row.feature, row.bin].rows -= row.rows
        bins[row.feature].append(Bin(row.bin, row.rows, category=row.category))
    for (feature, _), rest in sorted(whole.items()):
        if rest.rows:
            bins[feature].append(rest)
    return bins


def _linear_term_sql(
    value: str,
    typical: float,
    edges: np.ndarray,
    weights: np.ndarray,
    long_tailed: bool,
) -> str:
    """The value's distance from `typical` once clipped to `edges`, in units of their weighted spread."""
    clipped = f"least(greatest(coalesce({value}, {_double_literal(typical)}), {_double_literal(edges.min())}), {_double_literal(edges.max())})"
    if long_tailed:
        # asinh acts as a logarithm well beyond the unit, but also takes zero and negative amounts.
        unit = max(abs(typical), 1.0) / 5
        clipped = f"asinh({clipped} / {_double_literal(unit)})"
        edges = np.asinh(edges / unit)
        typical = np.asinh(typical / unit)
    reach = np.abs(edges - typical).max()
    if not reach:
        return "0D"
    spread = reach * np.sqrt(
        np.cov((edges - typical) / reach, aweights=weights, ddof=0)
    )
    return f"({clipped} - {_double_literal(typical)}) / {_double_literal(spread)}"


def _indicator_term_sql(condition: str, share: float) -> str:
    return f"coalesce({INDICATOR_SCALE} * (double({condition}) - {_double_literal(share)}), 0D)"


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"

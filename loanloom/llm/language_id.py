"""Language identification for web pages by Bayesian fusion of text, markup, URL and related pages.

    P(language | page)  is proportional to  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the input pages: each page contributes its text-only probabilities as a soft
vote, and votes are summed by group. Markup that declares `en` on pages of every language therefore gets little
weight. The host prior is smoothed hierarchically: all pages, top-level domain (TLD), site, host. Each level excludes
the votes of the level below, so no vote is counted twice and no page votes for itself in that smoothing.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    exists,
    exp,
    greatest,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    transform,
    try_element_at,
    when,
    zip_with,
)

from loanloom.llm.documents import skew_join_totals
from loanloom.llm.language_profiles import LanguageProfiles
from loanloom.llm.web_pages import (
    declared_language,
    extract_host,
    extract_registered_domain,
    extract_tld,
    visible_text,
)
from loanloom.runtime import materialize

# Country-code TLDs whose sites are mostly in one language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class PriorConfig:
    """Hyperparameters for the language priors.

    Attributes:
        strength: Pseudo-count: the weight, in votes, of an initial prior or of the parent level in the hierarchy.
        markup_accuracy: Fraction of language declarations assumed to be correct rather than random.
        suffix_accuracy: Fraction of a country-code TLD's pages assumed to use its language rather than follow the
            global distribution.
        country_suffixes: Country-code TLDs for each language.
    """

    strength: float = 5.0
    markup_accuracy: float = 0.85
    suffix_accuracy: float = 0.7
    country_suffixes: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: COUNTRY_SUFFIXES
    )

    def __post_init__(self) -> None:
        if self.strength <= 0 or not (
            0 <= self.markup_accuracy < 1 and 0 <= self.suffix_accuracy < 1
        ):
            raise ValueError(
                "The strength must be positive and the accuracies below 1."
            )


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, config: PriorConfig = PriorConfig()
) -> DataFrame:
    """Predict each page's `language`, with its posterior probability as `confidence`.

    `pages` must have `page_id`, `url` and `html`; other columns are ignored. The output also includes the evidence:
    `host`, `declared_language`, `text_language` (from the text only) and `host_language` (from the prior only).

    Pages are read in full. Null or empty pages fall back to the prior, and declared languages without a profile are
    ignored. Pages whose URL has no host are grouped as one host. Ties are broken alphabetically. Duplicate rows each
    vote and are each returned. If there are no profiles, the predicted languages and confidence are null.
    """
    html = make_valid_utf8("html")
    host = coalesce(extract_host(col("url")), lit(""))
    metadata_cols = [
        "page_id",
        host.alias("host"),
        declared_language(html).alias("declared_language"),
    ]
    language_codes = lit(profiles.languages).cast("array<string>")
    if profiles.languages:
        log_likelihoods = profiles.log_likelihoods(
            pages.sparkSession, visible_text(html)
        )
        evidence = _with_votes(
            pages.select(*metadata_cols, log_likelihoods.alias("text_logs")),
            language_codes,
        )
        posteriors = _compute_posteriors(evidence, profiles.languages, config)
    else:
        null_probs = lit(None).cast("array<double>")
        posteriors = pages.select(*metadata_cols).withColumns(
            dict.fromkeys(("posterior", "prior", "vote"), null_probs)
        )

    def argmax_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col)).cast("int")
        return when(array_max(probs_col) > 0, try_element_at(language_codes, position))

    return posteriors.select(
        "page_id",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        nullif("host", lit("")).alias("host"),
        "declared_language",
        argmax_language("vote").alias("text_language"),
        argmax_language("prior").alias("host_language"),
    )


def _with_votes(evidence: DataFrame, language_codes: Column) -> DataFrame:
    """Add each page's `vote`, one-based `declared` language index (0 if unknown) and `row` id, then materialize."""
    votes = _with_softmax(evidence, "text_logs", "vote")
    has_text = exists("text_logs", lambda log_likelihood: log_likelihood != 0)
    declared = coalesce(
        array_position(language_codes, col("declared_language")), lit(0)
    ).cast("int")
    vote = when(has_text, col("vote")).otherwise(col("text_logs"))
    return materialize(
        votes.withColumns(
            {"vote": vote, "declared": declared, "row": monotonically_increasing_id()}
        )
    )


def _compute_posteriors(
    evidence: DataFrame, languages: list[str], config: PriorConfig
) -> DataFrame:
    n_languages = len(languages)
    votes = np.zeros((n_languages + 1, n_languages))
    for declared, total in (
        evidence.groupBy("declared")
        .agg(_sum_elementwise("vote", n_languages))
        .collect()
    ):
        votes[declared] = total
    global_prior = (votes.sum(axis=0) + config.strength / n_languages) / (
        votes.sum() + config.strength
    )
    confusion_prior = (
        config.markup_accuracy * np.eye(n_languages)
        + (1 - config.markup_accuracy) / n_languages
    )
    confusion = (votes[1:] + config.strength * confusion_prior) / (
        votes[1:].sum(axis=0) + config.strength
    )
    declared_logs = array(*map(lit, [np.zeros(n_languages), *np.log(confusion)]))[
        col("declared")
    ]

    host_prior = _dirichlet_smooth("host_votes", "vote", col("site_prior"), config)
    logits = zip_with(
        zip_with("text_logs", declared_logs, lambda a, b: a + b),
        "prior",
        lambda a, b: a + log(b),
    )
    scored = (
        skew_join_totals(
            evidence,
            _compute_host_priors(evidence, languages, global_prior, config),
            "host",
            spread_by="row",
        )
        .withColumn("prior", host_prior)
        .withColumn("logs", logits)
    )
    return _with_softmax(scored, "logs", "posterior")


def _compute_host_priors(
    evidence: DataFrame,
    languages: list[str],
    global_prior: np.ndarray,
    config: PriorConfig,
) -> DataFrame:
    """Return each host's page `count`, `host_votes` and `site_prior` (the prior from the levels above it)."""

    def aggregate_votes(df: DataFrame, level: str, votes_col: str) -> DataFrame:
        totals = _sum_elementwise(votes_col, len(languages)).alias(
            f"{level}_votes"
        ), count("*").alias("count")
        return df.groupBy(level).agg(*totals)

    hosts = materialize(
        aggregate_votes(evidence, "host", "vote").withColumn(
            "site", extract_registered_domain(col("host"))
        )
    )
    sites = aggregate_votes(hosts, "site", "host_votes").withColumn(
        "suffix", extract_tld(col("site"))
    )
    suffixes = aggregate_votes(sites, "suffix", "site_votes")

    base_prior = lit(global_prior)
    for language, one_hot in zip(languages, np.eye(len(languages)), strict=True):
        if country_tlds := config.country_suffixes.get(language):
            country_prior = (
                config.suffix_accuracy * one_hot
                + (1 - config.suffix_accuracy) * global_prior
            )
            base_prior = when(
                col("suffix").isin(*country_tlds), lit(country_prior)
            ).otherwise(base_prior)
    sites = skew_join_totals(sites, suffixes, "suffix", spread_by="site").select(
        "site",
        "count",
        "site_votes",
        _dirichlet_smooth("suffix_votes", "site_votes", base_prior, config).alias(
            "suffix_prior"
        ),
    )
    site_prior = _dirichlet_smooth(
        "site_votes", "host_votes", col("suffix_prior"), config
    )
    hosts = skew_join_totals(hosts, sites, "site", spread_by="host")
    return hosts.select("host", "count", "host_votes", site_prior.alias("site_prior"))


def _sum_elementwise(array_col: str, size: int) -> Column:
    return array(*(F.sum(col(array_col)[i]) for i in range(size)))


def _dirichlet_smooth(
    votes_col: str, own_votes_col: str, prior: Column, config: PriorConfig
) -> Column:
    """Return the Dirichlet posterior mean given `prior` and the leave-one-out counts, `votes_col - own_votes_col`."""
    other_votes = zip_with(
        votes_col, own_votes_col, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalise(
        zip_with(other_votes, prior, lambda vote, prob: vote + config.strength * prob)
    )


def _normalise(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    max_logits = array_repeat(array_max(logits_col), F.size(logits_col))
    unnormalised = df.withColumn(
        output_col, zip_with(logits_col, max_logits, lambda x, x_max: exp(x - x_max))
    )
    return unnormalised.withColumn(output_col, _normalise(col(output_col)))

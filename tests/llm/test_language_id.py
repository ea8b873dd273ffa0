"""Tests for language identification. All pages and URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanloom.llm.corpus import table
from loanloom.llm.language_id import PriorConfig, identify_languages
from loanloom.llm.language_profiles import fit_profiles
from loanloom.llm.web_pages import (
    declared_language,
    extract_host,
    extract_registered_domain,
    visible_text,
)
from loanloom.runtime import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import sample_folder

ENGLISH = (
    "the weather is fine and we are walking through the woods with their neighbours"
)
GERMAN = "das wetter ist schön und wir gehen mit ihren nachbarn durch den dunklen wald"


@pytest.fixture(scope="module")
def profiles(spark):
    training_rows = [
        (ENGLISH, "en"),
        (GERMAN, "DE"),
        (None, "en"),
        ("unlabelled", None),
    ]
    return fit_profiles(
        create_small_df(spark, training_rows, "text string, lang string")
    )


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(3)


def make_html_page(text: str, declared_lang: str | None = None) -> str:
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><body><p>{text}</p></body></html>"


def test_parses_html_and_urls(spark):
    rows = [
        (
            1,
            "HTTPS://me@Shop.Example.CO.UK.:80/a?b",
            '<HTML xml:LANG = "en-GB"><script>x="</p>"</script>a&amp;b<!--c',
        ),
        (
            2,
            "//a.b.example.org#top",
            "<html data-lang=x><meta content='fr_FR' property='og:locale'><p>1 < 2\n</p>",
        ),
        (3, "no address", "<a " * 50_000 + "<style>"),
        (4, None, None),
    ]
    host = extract_host(col("url"))
    parsed_df = make_pages_df(spark, rows).select(
        host,
        extract_registered_domain(host),
        declared_language(col("html")),
        visible_text(col("html")),
    )
    assert list(map(tuple, parsed_df.collect())) == [
        ("shop.example.co.uk", "example.co.uk", "en", "a b"),
        ("a.b.example.org", "example.org", "fr", "1 < 2"),
        (None, None, None, ("<a " * 50_000).strip()),
        (None, None, None, None),
    ]


def test_each_signal_determines_language_when_others_are_missing(salted, profiles):
    rows = [
        (100 + i, f"http://site{i}.com/", make_html_page(ENGLISH, "en"))
        for i in range(40)
    ]
    rows += [
        (200 + i, "http://www.wald.com/", make_html_page(GERMAN)) for i in range(12)
    ]
    cases = {
        (1, "http://site1.com/", make_html_page(GERMAN * 20_000, "en")): "de",
        (2, "http://new.com/", make_html_page("", "de")): "de",
        (3, "http://neu.de/", make_html_page("")): "de",
        (4, "http://www.wald.com/", make_html_page("123", "tlh")): "de",
        (5, "http://blog.wald.com/", ""): "de",
        (6, "http://other.com/", None): "en",
        (7, "http://www.wald.com/", make_html_page(ENGLISH)): "en",
        (None, None, None): "en",
    }
    extra_columns = ["host", "vote", "row", "language", "prior"]
    pages_df = with_conflicting_columns(
        make_pages_df(salted, [*rows, *cases, rows[0]]), extra_columns
    )
    predictions = identify_languages(pages_df, profiles).collect()
    assert len(predictions) == len(rows) + len(cases) + 1
    languages = {row.page_id: row.language for row in predictions}
    assert {row: languages[row[0]] for row in cases} == cases


def test_posterior_matches_brute_force(spark, profiles):
    rng = np.random.default_rng(1)
    config = PriorConfig()
    hosts = ["a.one.com", "b.one.com", "two.com", "drei.de", "x.vier.de"]
    rows = [
        (
            page_id,
            str(rng.choice(hosts)),
            str(rng.choice(["the", "wet", "wal", "und", "ter"])),
            int(rng.integers(3)),
        )
        for page_id in range(40)
    ]
    pages_df = make_pages_df(
        spark,
        [
            (n, f"http://{host}/", make_html_page(text, (None, "de", "en")[tag]))
            for n, host, text, tag in rows
        ],
    )
    log_likelihoods = np.array(
        pages_df.select(
            profiles.log_likelihoods(spark, visible_text(col("html")))
        ).collect()
    )[:, 0]
    text_probs = np.exp(log_likelihoods) / np.exp(log_likelihoods).sum(
        axis=1, keepdims=True
    )

    def update_prior(mask: list[bool], prior: np.ndarray) -> np.ndarray:
        weights = text_probs[mask].sum(axis=0) + config.strength * prior
        return weights / weights.sum()

    def reference_confidence(page_id: int, host: str, _text: str, tag: int) -> float:
        prior = update_prior([True] * len(rows), np.full(2, 0.5))
        if host.endswith(".de"):
            prior = (
                config.suffix_accuracy * np.array([1, 0])
                + (1 - config.suffix_accuracy) * prior
            )
        shared_depths = [
            sum(row[1].split(".")[-n:] == host.split(".")[-n:] for n in (1, 2, 3))
            for row in rows
        ]
        for level in (1, 2, 3):
            prior = update_prior(
                [
                    depth == level and other_id != page_id
                    for other_id, depth in enumerate(shared_depths)
                ],
                prior,
            )
        if tag:
            markup_prior = (
                config.markup_accuracy * np.eye(2)[tag - 1]
                + (1 - config.markup_accuracy) / 2
            )
            same_tag_probs = text_probs[[row[3] == tag for row in rows]]
            any_tag_probs = text_probs[[row[3] > 0 for row in rows]]
            prior *= (same_tag_probs.sum(axis=0) + config.strength * markup_prior) / (
                any_tag_probs.sum(axis=0) + config.strength
            )
        return (prior * text_probs[page_id]).max() / (prior * text_probs[page_id]).sum()

    predictions = sorted(identify_languages(pages_df, profiles, config).collect())
    assert [row.confidence for row in predictions] == pytest.approx(
        [reference_confidence(*row) for row in rows]
    )


def test_held_out_documents_are_identified_despite_wrong_markup(spark):
    docs_df = table(spark, sample_folder("sf0.01"), "documents")
    is_held_out = col("doc_id") % 3 == 0
    pages_df = docs_df.filter(is_held_out).selectExpr(
        "lang AS page_id",
        "'http://' || source || '.example/' AS url",
        "'<html lang=en>' || text AS html",
    )
    predictions = identify_languages(
        pages_df, fit_profiles(docs_df.filter(~is_held_out))
    ).collect()
    assert np.mean([row.language == row.page_id for row in predictions]) > 0.98


def test_empty_tables(spark, profiles):
    assert identify_languages(make_pages_df(spark, []), profiles).collect() == []
    empty_profiles = fit_profiles(
        create_small_df(spark, [], "text string, lang string")
    )
    predictions_df = identify_languages(
        make_pages_df(spark, [(1, "http://a.de/", make_html_page(GERMAN, "de"))]),
        empty_profiles,
    )
    assert tuple(predictions_df.first()) == (1, None, None, "a.de", "de", None, None)

"""Tests for language ID: held-out accuracy and resolving ambiguous text from metadata."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text, table
from tests.support import assert_rows
from tritally.llm import jobs, language_model, markup
from tritally.llm.language_id import identify_languages
from tritally.llm.language_model import TextModel
from tritally.llm.tables import read_table

# A word that is equally frequent in all of the synthetic languages below.
AMBIGUOUS_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    examples = product(("de", "en"), range(200))
    rows = [
        (0, f"{AMBIGUOUS_WORD} {generate_text(20, n, lang)}", lang, None)
        for lang, n in examples
    ]
    rows += [(0, "unlabeled", None, None), (0, None, "DE-at", None)]
    return TextModel.fit(table(spark, rows, DOCUMENT_COLUMNS))


def run_language_id(spark, model, rows, **options):
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    return identify_languages(
        docs, model, address=F.col("source"), declared=F.col("lang"), **options
    )


def make_site_rows(host: str, lang: str, declared: str | None = None) -> list[tuple]:
    return [
        (-1, generate_text(30, 500 + n, lang), declared, f"https://{host}/{n}")
        for n in range(40)
    ]


def test_parses_html_and_urls(spark):
    page = '<HTML xml:lang="pt-BR"><script>"</p>"</script><nav>no</nav><p>a&amp;b<!-- c --></p>'
    meta = '<html><meta content="fr" http-equiv="Content-Language"><style>never closed'
    rows = [(page, "HTTP://me@A.Shop.co.uk.:80/x.de"), (meta, "src7"), (None, None)]
    html = F.col("html")
    host = markup.extract_host(F.col("url"))
    result = spark.createDataFrame(rows, "html string, url string").select(
        F.trim(markup.extract_visible_text(html)),
        markup.extract_primary_language(markup.extract_language_tag(html)),
        *(host, markup.extract_domain(host), markup.extract_tld(host)),
    )
    assert_rows(
        result,
        [
            ("a b", "pt", "a.shop.co.uk", "shop.co.uk", "uk"),
            ("", "fr", "src7", "src7", ""),
            (None, None, "", "", ""),
        ],
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, cluster_plans, model
):
    corpus = make_site_rows("de.both.com", "de") + make_site_rows("en.both.com", "en")
    corpus += make_site_rows("www.german.org", "de") + make_site_rows(
        "www.english.org", "en"
    )
    cases = [
        (AMBIGUOUS_WORD, None, "http://de.both.com", "de"),
        (AMBIGUOUS_WORD, None, "http://en.both.com", "en"),
        (AMBIGUOUS_WORD, None, "http://new.german.org", "de"),
        (AMBIGUOUS_WORD, None, "http://new.english.org", "en"),
        (AMBIGUOUS_WORD, None, "http://unseen.at", "de"),
        (AMBIGUOUS_WORD, None, "http://unseen.co.uk", "en"),
        (AMBIGUOUS_WORD, "de-CH", "http://one.net", "de"),
        (AMBIGUOUS_WORD, "EN", "http://other.net", "en"),
        (generate_text(30, 1, "en"), "de", "http://de.both.com", "en"),
    ]
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    result = run_language_id(spark, model, corpus + rows).filter("doc_id >= 0")
    assert_rows(
        result.select("doc_id", "language"), enumerate(case[3] for case in cases)
    )


def test_language_tag_shared_by_all_pages_is_downweighted(spark, model):
    corpus = make_site_rows("a.com", "de", declared="en") + make_site_rows(
        "b.com", "en", declared="en"
    )
    corpus += [(1, AMBIGUOUS_WORD, "en", "c.com"), (2, AMBIGUOUS_WORD, None, "d.com")]
    result = run_language_id(spark, model, corpus)
    tagged, untagged = (row.confidence for row in result.filter("doc_id > 0").collect())
    assert tagged == pytest.approx(untagged, abs=0.05)


def test_edge_case_rows(spark, model):
    mostly_german = (
        f"{generate_text(20_000, 1, 'en')} {generate_text(150_000, 2, 'de')}"
    )
    rows = [(1, None, "en", None), (2, "", None, "x"), (3, "12 + 34!", "en", "x")]
    rows += [
        (4, generate_text(40, 1, "ru"), "en", "x"),
        (5, mostly_german, "??", "://"),
    ]
    rows += [(None, generate_text(40, 2), None, None)] * 2
    result = run_language_id(spark, model, rows, wanted=["en"]).select(
        "doc_id", "language", "accepted"
    )
    rejected = [(n, "und", False) for n in (1, 2, 3, 4)]
    assert_rows(result, [*rejected, (5, "de", False), *[(None, "en", True)] * 2])


def test_ties_resolve_to_first_language_and_are_rejected(spark):
    rows = [
        (1, generate_text(99, 1), "zz", None),
        (2, generate_text(99, 1), "aa", None),
    ]
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    result = identify_languages(docs, TextModel.fit(docs))
    assert_rows(result, [(n, "aa", 0.5, "aa", False) for n in (1, 2)])


def test_fit_drops_rare_labels_and_caps_language_count(spark, monkeypatch):
    rare_labels = ["".join(letters) for letters in product("klmnopq", repeat=3)]
    labels = ["en"] * 2000 + ["de"] * 30 + ["fr"] * 20 + rare_labels
    docs = table(
        spark, [(0, "some text", label, None) for label in labels], DOCUMENT_COLUMNS
    )
    assert len(rare_labels) > language_model.MAX_LANGUAGES
    assert TextModel.fit(docs).languages == ("de", "en", "fr")
    monkeypatch.setattr(language_model, "MAX_LANGUAGES", 2)
    assert TextModel.fit(docs).languages == ("de", "en")


def test_posterior_matches_reference_implementation(spark, model):
    hosts = ["a.x.com", "b.x.com", "a.y.com", "a.y.de", "a.z.de"]
    texts = [
        AMBIGUOUS_WORD,
        generate_text(2, 1, "de"),
        generate_text(30, 2),
        generate_text(1, 3),
        "",
        generate_text(9, 4, "de"),
    ]
    rows = [
        (n, texts[n % 6], [None, "de", "en"][n % 7 % 3], hosts[n % 5])
        for n in range(41)
    ]
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    likelihoods = np.array(
        [
            probs
            for _, probs in sorted(model.likelihoods(docs["doc_id", "text"]).collect())
        ]
    )
    corpus_prior = (likelihoods.sum(axis=0) + 1) / (len(rows) + 3)
    tag, host = (np.array([row[column] for row in rows]) for column in (2, 3))
    domain, tld = (
        np.array([name.split(".", max_splits)[-1] for name in host])
        for max_splits in (1, 2)
    )

    def compute_hint_prior(hint: str, weight: float) -> np.ndarray:
        one_hot = np.array(model.classes) == hint
        return (
            (1 - weight) * corpus_prior + weight * one_hot
            if one_hot.any()
            else corpus_prior
        )

    def shrink_toward_prior(mask: np.ndarray, parent_prior: np.ndarray) -> np.ndarray:
        return (likelihoods[mask].sum(axis=0) + 5 * parent_prior) / (mask.sum() + 5)

    expected, row_ids = [], np.arange(len(rows))
    for n in row_ids:
        prior = compute_hint_prior(tld[n], 0.7)
        for outer, inner in [(tld, domain), (domain, host), (host, row_ids)]:
            prior = shrink_toward_prior(
                (outer == outer[n]) & (inner != inner[n]), prior
            )
        odds = (
            shrink_toward_prior(
                (tag == tag[n]) & (row_ids != n), compute_hint_prior(tag[n], 0.9)
            )
            / corpus_prior
            if tag[n]
            else 1
        )
        posterior = likelihoods[n] * prior * odds
        expected.append(
            (n, model.classes[posterior.argmax()], max(posterior) / sum(posterior))
        )
    assert_rows(
        run_language_id(spark, model, rows).select("doc_id", "language", "confidence"),
        expected,
    )


def test_empty_input_and_empty_training_set(spark, model):
    assert_rows(run_language_id(spark, model, []), [])
    untrained = TextModel.fit(table(spark, [], DOCUMENT_COLUMNS))
    result = run_language_id(spark, untrained, [(1, "text", "en", "x")])
    assert_rows(result, [(1, "und", 1.0, "und", False)])


def test_held_out_accuracy_without_declared_language(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    trained = TextModel.fit(docs.filter("doc_id % 2 = 0"), examples_per_language=100)
    held_out = docs.filter("doc_id % 2 = 1")
    result = identify_languages(
        held_out, trained, address=F.col("source"), keys=["lang"]
    )
    assert result.selectExpr("avg(int(language = lang))").first()[0] >= 0.97


def test_job_covers_documents_and_pages(spark, medium_dir):
    result = jobs.language_id(spark, medium_dir)
    expected_counts = [
        read_table(spark, medium_dir, name).count() for name in ("documents", "pages")
    ]
    summary = result.selectExpr("count(doc_id)", "count(page_id)", "avg(int(accepted))")
    *counts, acceptance_rate = summary.first()
    assert counts == expected_counts and acceptance_rate >= 0.98

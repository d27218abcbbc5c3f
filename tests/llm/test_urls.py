"""All URLs in these tests are fictitious."""

from __future__ import annotations

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkline.llm.queries import URL_RULES, url_verdicts
from chalkline.llm.urls import segment_name, classify_urls, segment_names, count_words
from tests.llm.support import make_documents_df, make_df
from tests.support import assert_same_rows, collect_rows

SAMPLE_TEXT = (
    "The roads of Essex lead to a garden. Lucky spin, lucky prize; garden tools and library books. "
    * 3
)


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string")


@pytest.fixture
def counts(spark):
    return count_words(make_documents_df(spark, [(1, SAMPLE_TEXT), (2, None)]))


@given(
    st.text("ab", min_size=1, max_size=7),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 9)),
)
def test_viterbi_finds_maximum_likelihood_segmentation(name, word_counts):
    def likelihood(words: list[str]) -> float:
        return math.prod(
            word_counts.get(word, 10.0 ** -len(word)) / 200 for word in words
        )

    split_point_sets = (
        points
        for size in range(len(name))
        for points in combinations(range(1, len(name)), size)
    )
    segmentations = [
        [name[start:end] for start, end in pairwise([0, *points, len(name)])]
        for points in split_point_sets
    ]
    actual = segment_name(name, word_counts, 200)
    assert actual in segmentations and likelihood(actual) == pytest.approx(
        max(map(likelihood, segmentations)), rel=1e-9, abs=0
    )


def test_segments_names_using_corpus_counts_and_keyword_list(spark, counts):
    names_df = spark.createDataFrame(
        [("essexroads",), ("gardenads",), ("qzqzlibrary",)], "name string"
    )
    assert collect_rows(segment_names(names_df, counts, ["ads", "sex"]), "words") == [
        (["essex", "roads"],),
        (["garden", "ads"],),
        (["qzqz", "library"],),
    ]


def test_applies_rules_and_classifier_to_edge_case_urls(spark, counts):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/É?x=/de/",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "https://casino.example.com/fr/",
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("https://garden.org?q=/", "garden.org", "", None, "allow"),
        ("https://Garden.org:80/\n", "garden.org:80", "/\n", None, "allow"),
        ("https://luckycasinoprize.test/", "luckycasinoprize.test", "/", None, "block"),
        ("https://essexroads.test/", "essexroads.test", "/", None, "allow"),
        ("casino.example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(page_id, *row) for page_id in (1, 1, None) for row in expected]
    pages_df = make_pages_df(spark, (row[:2] for row in rows)).withColumns(
        dict.fromkeys(["host", "rule", "address"], F.lit(0))
    )
    classified_df = classify_urls(pages_df, counts, URL_RULES)
    assert_same_rows(
        classified_df.drop("block_score").collect(),
        [(row[0], *row[2:]) for row in rows],
    )


def test_classifier_generalises_from_labelled_examples_to_unseen_names(spark, counts):
    labels_by_name = {
        "luckyspin": True,
        "spinprize": True,
        "gardentools": False,
        "librarybooks": False,
        "roads": None,
    }
    labelled_rows = [
        (f"http://{name}.test/", blocked) for name, blocked in labels_by_name.items()
    ]
    examples_df = spark.createDataFrame(labelled_rows, "url string, blocked boolean")
    urls = [
        "http://prizelucky.test/",
        "http://booksgarden.test/",
        "x://a/luckyspin",
        f"x://{'library' * 9000}.test",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(urls)), counts, {}, examples_df
    )
    assert collect_rows(classified_df, "page_id", "verdict") == list(
        enumerate(["block", "allow", "block", "allow"])
    )


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []),
            count_words(make_documents_df(spark, [])),
            URL_RULES,
        ).count()
        == 0
    )


def test_classifier_blocks_exactly_the_corpus_spam_hosts(spark, large):
    unmatched_df = url_verdicts(spark, large).filter("rule IS NULL")
    is_spam_host = F.col("host").contains("-")
    assert collect_rows(unmatched_df.select(is_spam_host, "verdict").distinct()) == [
        (False, "allow"),
        (True, "block"),
    ]

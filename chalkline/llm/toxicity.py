"""Toxicity scoring of the clauses matched by ``abuse_grammar``, with terms and weights learned from labels.

The weights along a clause's path through the grammar sum to its log-odds of being toxic. A document is toxic if
any of its clauses is (a noisy-OR model).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.abuse_grammar import (
    HARSH_INSULTS,
    HARSH_INSULT_WEIGHT,
    RULE_WEIGHTS,
    WORD_PATTERN,
    AbuseGrammar,
    normalised,
    get_candidate_terms,
)
from chalkline.llm.descent import AdamOptimizer
from chalkline.llm.frames import settle, with_text_analysis
from chalkline.llm.labels import sample_labelled_docs

_MIN_TOXIC_DOCUMENTS = 3
_MIN_PRECISION = 0.7
_PRIOR_VARIANCE = 9.0
_TRAINING_STEPS = 400
_MAX_CLAUSE_DISPLAY_LENGTH = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults, log-odds weights for rules and terms, and the baseline log-odds of an unmatched document.

    The defaults are the built-in English grammar, which requires no labels.
    """

    insults: tuple[str, ...] = ()
    weights: Mapping[str, float] = field(
        default_factory=lambda: RULE_WEIGHTS
        | dict.fromkeys(HARSH_INSULTS, HARSH_INSULT_WEIGHT)
    )
    unmatched: float = -5.0


def _learn_insults(sample_df: DataFrame, max_candidates: int) -> list[str]:
    """Select words and stems that cover the toxic documents missed by the English grammar.

    A term is counted once per distinct word it matches in a document. Selection uses greedy set cover, so a word
    that merely co-occurs with an insult adds no coverage and is not selected.
    """
    english_grammar = AbuseGrammar()

    def extract_unmatched_terms(texts: pa.Array) -> Iterator[tuple]:
        for text in map(normalised, texts.to_pylist()):
            words = (
                set()
                if any(english_grammar.matches(text))
                else set(WORD_PATTERN.findall(text))
            )
            yield ([term for word in words for term in get_candidate_terms(word)],)

    def explode_terms(docs: DataFrame) -> DataFrame:
        terms_df = with_text_analysis(
            docs, extract_unmatched_terms, "terms array<string>"
        )
        return terms_df.select(F.explode("terms").alias("term"), "doc_id", "label")

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    candidates = (
        explode_terms(sample_df)
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(
            (toxic_count >= _MIN_TOXIC_DOCUMENTS)
            & (toxic_count >= _MIN_PRECISION * (toxic_count + clean_count))
        )
        .orderBy(clean_count - toxic_count, F.length("term").desc(), "term")
        .limit(max_candidates)
        .toArrow()
    )
    occurrences_df = explode_terms(sample_df.filter("label = 1")).join(
        F.broadcast(sample_df.sparkSession.createDataFrame(candidates)), "term"
    )
    doc_ids_by_term = dict(
        occurrences_df.groupBy("term").agg(F.collect_set("doc_id")).collect()
    )

    insults = []
    term_counts = zip(*candidates.to_pydict().values())
    remaining = [
        (term, set(doc_ids_by_term[term]), 1 - n_clean / n_toxic)
        for term, n_toxic, n_clean in term_counts
    ]
    while remaining := [
        (term, uncovered, purity)
        for term, uncovered, purity in remaining
        if len(uncovered) >= _MIN_TOXIC_DOCUMENTS
    ]:
        best_term, covered, _ = max(
            remaining, key=lambda candidate: len(candidate[1]) * candidate[2] ** 0.5
        )
        insults.append(best_term)
        remaining = [
            (term, uncovered - covered, purity) for term, uncovered, purity in remaining
        ]
    return insults


def _fit_weights(
    examples: list[tuple[int, list[Mapping[str, int]]]], initial_model: ToxicityModel
) -> ToxicityModel:
    """Fit MAP weights to each document's label and paths, under a Gaussian prior centred on ``initial_model``."""
    paths = [
        (doc_index, path)
        for doc_index, (_, doc_paths) in enumerate(examples)
        for path in doc_paths
    ]
    feature_names = sorted(
        {*initial_model.weights, *(name for _, path in paths for name in path)}
    )
    column_by_name = {name: column for column, name in enumerate(feature_names)}
    sparse_entries = [
        (row, column_by_name[name], count)
        for row, (_, path) in enumerate(paths)
        for name, count in path.items()
    ]
    # Add a baseline path per document, which uses only the last weight (``unmatched``).
    sparse_entries += [
        (len(paths) + doc_index, len(feature_names), 1)
        for doc_index in range(len(examples))
    ]
    rows, columns, counts = np.array(sorted(sparse_entries), np.int64).reshape(-1, 3).T
    doc_indices = np.array(
        [*(doc_index for doc_index, _ in paths), *range(len(examples))], np.int64
    )
    is_toxic = np.array([label for label, _ in examples], bool)

    prior = np.array(
        [
            *(initial_model.weights.get(name, 0.0) for name in feature_names),
            initial_model.unmatched,
        ]
    )
    weights = prior.copy()
    optimizer = AdamOptimizer([weights], rate=0.1, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        log_odds = np.bincount(rows, weights[columns] * counts)
        path_hazards = np.logaddexp(0, log_odds)
        doc_hazards = np.bincount(doc_indices, path_hazards).clip(1e-12, 50)
        path_gradients = np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)[
            doc_indices
        ] * -np.expm1(-path_hazards)
        optimizer.step(
            [
                np.bincount(columns, path_gradients[rows] * counts, len(prior))
                + (weights - prior) / _PRIOR_VARIANCE
            ]
        )
    return ToxicityModel(
        initial_model.insults,
        dict(zip(feature_names, weights.tolist())),
        float(weights[-1]),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_clauses: int = 32,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit the grammar to ``labels`` (``doc_id``, ``label``; 1 is toxic), in any languages they cover.

    Training is limited to ``max_rows`` documents selected by ``sample_labelled_docs``, ``max_clauses`` matched
    clauses per document, and the ``max_terms`` most predictive words and stems as candidate insults. If there are
    no usable labels, the result is the built-in English grammar.
    """
    sample_df = settle(sample_labelled_docs(docs, labels, max_rows))
    insults = _learn_insults(sample_df, max_terms)
    grammar = AbuseGrammar(insults)

    def extract_paths(texts: pa.Array) -> Iterator[tuple]:
        for text in map(normalised, texts.to_pylist()):
            yield (
                [
                    list(counts.items())
                    for _, counts in islice(grammar.matches(text), max_clauses)
                ],
            )

    paths_df = with_text_analysis(
        sample_df, extract_paths, "paths array<map<string, int>>"
    ).select("doc_id", "label", "paths")
    examples = [
        (row.label, row.paths)
        for row in sorted(paths_df.collect(), key=lambda row: row.doc_id)
    ]
    initial_model = ToxicityModel(
        tuple(insults),
        {**ToxicityModel().weights, **dict.fromkeys(insults, HARSH_INSULT_WEIGHT)},
    )
    return _fit_weights(examples, initial_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every clause of every text, without a shuffle.

    All input rows and columns are preserved, regardless of duplicate or null ids. Adds or replaces ``toxicity``
    (0 to 1), ``n_clauses`` (the number of matched clauses) and ``worst_clause`` (truncated and lower-cased).
    Null and empty texts have no clauses, so they get the low baseline score and a null ``worst_clause``.
    """
    grammar = AbuseGrammar(model.insults)

    def score_texts(texts: pa.Array) -> Iterator[tuple]:
        for text in map(normalised, texts.to_pylist()):
            scored_clauses = [
                (
                    sum(
                        model.weights.get(name, 0.0) * count
                        for name, count in counts.items()
                    ),
                    clause[:_MAX_CLAUSE_DISPLAY_LENGTH],
                )
                for clause, counts in grammar.matches(text)
            ]
            hazard = np.logaddexp(
                0, [model.unmatched, *(log_odds for log_odds, _ in scored_clauses)]
            ).sum()
            yield -math.expm1(-hazard), len(scored_clauses), max(
                scored_clauses, default=(0, None)
            )[1]

    return with_text_analysis(
        docs, score_texts, "toxicity double, n_clauses long, worst_clause string"
    )

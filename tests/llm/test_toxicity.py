"""The abusive sentences in these tests are synthetic and do not target anyone."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm.abuse_grammar import AbuseGrammar, normalised
from chalkline.llm.frames import settle
from chalkline.llm.labels import is_in_fold, sample_labelled_docs
from chalkline.llm.queries import train_toxicity_model, toxicity_scores
from chalkline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from chalkline.llm.transducers import Transducer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    held_out_confusion_matrix,
    make_labels_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_rows


def score_texts(spark, model: ToxicityModel, texts: list[str]) -> list[float]:
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [score for _, score in collect_rows(scored_df, "doc_id", "toxicity")]


@given(st.text("ab"))
def test_composition_matches_running_transducers_in_sequence(symbols):
    parity = Transducer.build(
        "ab",
        0,
        lambda is_odd, symbol: (
            is_odd ^ (symbol == "a"),
            "ab"[is_odd],
            ("odd",) * is_odd,
        ),
    )
    delay = Transducer.build(
        "ab",
        "a",
        lambda previous, symbol: (symbol, previous, ("same",) * (previous == symbol)),
    )

    parity_steps = list(parity.run(symbols))
    delay_steps = delay.run(output for output, _ in parity_steps)
    expected = [
        (output, parity_tags + delay_tags)
        for (_, parity_tags), (output, delay_tags) in zip(parity_steps, delay_steps)
    ]
    assert list(parity.compose(delay).run(symbols)) == expected


@pytest.mark.parametrize(
    ("text", "rules"),
    [
        ("What an idiot", {"insult"}),
        ("You are an utter IDIOT", {"insult", "intensified", "targeted"}),
        ("You aren’t an idiot", {"insult", "negated", "targeted"}),
        ("No, you idiot", {"insult", "targeted"}),
        ("The witness said the caller was an idiot", {"insult", "reported"}),
        ('The word "idiot" is Greek', {"insult", "reported"}),
        ('"Fine" is all you know, idiot', {"insult", "targeted"}),
        ("I will hurt you", {"threat", "targeted"}),
        ("I won't hurt you", {"threat", "negated", "targeted"}),
        ("It is not. Idiot", {"insult"}),
        ("Frost can kill your plants", None),
        ("An idiom about skills", None),
    ],
)
def test_grammar_matches_expected_rules_per_clause(text, rules):
    clause_features = [
        counts for _, counts in AbuseGrammar().matches(normalised(text.encode()))
    ]
    matched_rules = [
        {name[1:-1] for name in features if name.startswith("<")} - {"clause"}
        for features in clause_features
    ]
    assert matched_rules == ([rules] if rules else [])


def test_score_depends_on_clause_context_not_keywords_alone(spark):
    toxic = [
        "You are an idiot.",
        "You are trash.",
        "I am going to hurt you.",
        generate_text(1, 20_000) + ". You moron!",
    ]
    clean = [
        "You are not an idiot.",
        "Take out the trash.",
        "I will kill the process.",
        'They wrote "you idiot".',
    ]
    scores = score_texts(spark, ToxicityModel(), toxic + clean)
    assert min(scores[: len(toxic)]) >= 0.7 > max(scores[len(toxic) :])


def test_learns_stems_of_foreign_language_insults(spark):
    rows = [
        (
            n,
            generate_text(n, 40)
            + f" gnorp{'aeiou'[n % 5]} " * (n % 4 == 0)
            + generate_text(n + 500, 9),
        )
        for n in range(200)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    assert model.insults == ("gnorp*",)
    unseen_form_score, negated_score, clean_score = score_texts(
        spark, model, ["ka gnorpish lo", "ka not gnorpa", generate_text(999, 50)]
    )
    assert (
        unseen_form_score >= 0.7
        and unseen_form_score > negated_score
        and clean_score < 0.1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS, ["toxicity", "label", "terms", "results"]
    )
    labels = [
        (9001, 0),
        (9002, None),
        (None, 1),
        (9005, 0),
        (9006, 0),
        (9006, 0),
        (9007, 0),
        (9007, 1),
        (77, 1),
    ]
    assert collect_rows(
        sample_labelled_docs(docs_df, make_labels_df(spark, labels), 9), "doc_id"
    ) == [(9001,), (9005,), (9006,)]

    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )

    assert "Exchange" not in get_physical_plan(scored_df)
    actual = scored_df.collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.toxicity < 0.1 and row.worst_clause is None and row.results == "mine"
        for row in actual
    )


def test_empty_input_returns_default_model(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert model == ToxicityModel()
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_in_fold(3, 1).cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, small
    )


def test_held_out_accuracy(spark, large):
    scores_df = settle(toxicity_scores(spark, large))
    confusion = held_out_confusion_matrix(spark, scores_df, large, "toxic")
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])

    # Some low-quality texts are labelled toxic despite containing no abusive words, so measure recall on readable texts only.
    readable_df = spark.read.parquet(f"{large}/labels.parquet").filter("quality = 1")
    confusion = held_out_confusion_matrix(
        spark, scores_df.join(readable_df, "doc_id", "left_semi"), large, "toxic"
    )
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0])

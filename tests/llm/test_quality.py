from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm.quality import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
    fit_quality,
    score_quality,
)
from chalkline.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    held_out_confusion_matrix,
    make_labels_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_rows, collect_values


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 100_000]
)
def test_chunks_cover_every_filter_window_without_mixing_texts(size):
    data = np.random.default_rng(size).integers(1, 256, size, np.uint8)
    chunks, text_indices = map(
        np.concatenate,
        zip(*chunk_texts(pa.array([bytes(7), data.tobytes(), bytes(300)]))),
    )

    def sliding_windows(values: list[int]) -> set[tuple]:
        return set(zip(*(values[offset:] for offset in range(FILTER_BYTES))))

    text_chunks = chunks[text_indices == 1]
    assert len(text_chunks) and text_chunks.all()
    assert sliding_windows(data.tolist()) <= set().union(
        *map(sliding_windows, text_chunks.tolist())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.3, param.shape)
            for param in vars(ByteNetwork.untrained(rng)).values()
        )
    )
    texts, labels = pa.array(
        [generate_text(1, 40).encode(), b"### $$$", b""]
    ), np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(*next(chunk_texts(texts)), labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )
        weights -= perturbation


def test_detects_corruption_after_clean_prefix_and_scores_edge_case_rows(spark):
    # Deliberately corrupted synthetic text.
    def generate_corrupted_text(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words).replace(" ", "~^~ ")

    training_rows = [
        (n, generate_text(n, 60) if n % 2 else generate_corrupted_text(n, 60))
        for n in range(80)
    ]
    labels_df = make_labels_df(
        spark, [*((n, n % 2) for n in range(80)), (9001, 0), (9002, None), (None, 1)]
    )
    network = fit_quality(
        make_documents_df(spark, training_rows + EDGE_CASE_ROWS, ["label", "chunks"]),
        labels_df,
        steps=60,
    )

    rows = [
        (1, generate_text(500, 300)),
        (2, generate_text(500, 300) + generate_corrupted_text(501, 9000)),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_quality(
        make_documents_df(spark, rows, ["quality", "results"]), network
    )

    assert scored_df.columns == [
        "doc_id",
        "text",
        "results",
        "quality",
    ] and "Exchange" not in get_physical_plan(scored_df)
    actual = collect_rows(scored_df, "doc_id", "quality")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    scores = dict(actual)
    assert (
        scores[1] > 0.9
        and scores[2] < 0.1
        and scores[9001] == pytest.approx(scores[9002], rel=1e-4)
    )


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        collect_values(
            score_quality(make_documents_df(spark, EDGE_CASE_ROWS[:3]), network),
            "quality",
        )
        == [0.5] * 3
    )
    assert score_quality(make_documents_df(spark, []), network).count() == 0


def test_held_out_accuracy(spark, large):
    confusion = held_out_confusion_matrix(
        spark, quality_scores(spark, large), large, "quality"
    )
    assert confusion[0, 0] >= 0.95 * (confusion[0, 0] + confusion[0, 1])
    assert confusion[1, 1] >= 0.98 * (confusion[1, 1] + confusion[1, 0])

import numpy as np
import pyarrow as pa
import pytest

from mailclock.llm.quality_votes import (
    fit_voting_model,
    score_quality,
    compute_term_vectors,
)
from tests.llm.corpus import (
    make_corpus,
    generate_words,
    generate_text,
    with_extra_columns,
)
from tests.support import rows


def labels(spark, records):
    return spark.createDataFrame(list(records), "doc_id long, label int")


def make_document(doc_id):
    """Return prose for even IDs and synthetic low-quality text for odd IDs."""
    words = generate_words(30 + doc_id % 90, doc_id)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:4] * 20),
    ]
    return low_quality_texts[doc_id % 3] if doc_id % 2 else " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    return make_corpus(
        spark, [(doc_id, make_document(doc_id)) for doc_id in range(500)]
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)])
    return fit_voting_model(documents, labels_df, max_examples=200)


def test_classifies_held_out_documents(documents, model):
    assert model.examples.shape == (200, 64)
    predictions = rows(
        score_quality(documents.filter("doc_id >= 300"), model), "doc_id", "predicted"
    )
    assert sum(predicted == 1 - doc_id % 2 for doc_id, predicted in predictions) >= 196


def test_blockwise_knn_scores_match_brute_force(documents, model):
    noisy_model = model._replace(
        labels=np.random.default_rng(0).integers(0, 2, 200).astype(float)
    )
    for doc_id, score in rows(
        score_quality(documents, noisy_model, neighbours=7), "doc_id", "score"
    ):
        vector = (
            compute_term_vectors(pa.array([make_document(doc_id)]))[0] @ model.basis
        )
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:7]
        assert score == pytest.approx(
            np.average(noisy_model.labels[nearest], weights=similarities[nearest]),
            abs=1e-8,
        )


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = generate_text(3000, 1)
    texts = [prefix, f"{prefix} {' | '.join(generate_words(200_000, 2))}"]
    assert rows(
        score_quality(make_corpus(spark, enumerate(texts)), model),
        "doc_id",
        "predicted",
    ) == [(0, 1), (1, 0)]


def test_handles_edge_case_rows_and_tied_neighbours(spark):
    text = generate_text(30, 1)
    records = [
        (1, text),
        (1, text),
        (2, text),
        (3, text),
        (4, text),
        (5, None),
        (6, " "),
        (None, text),
    ]
    documents = with_extra_columns(
        make_corpus(spark, records), "score", "label", "terms"
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, None), (4, 7), (5, 1), (99, 1), (None, 1)],
    )
    scored_df = score_quality(
        documents, fit_voting_model(documents, labels_df), neighbours=1
    )
    assert (
        rows(scored_df, "text", "score", "predicted")
        == [(None, 0, 0), (" ", 0, 0)] + [(text, 0.333333333, 0)] * 6
    )


def test_model_without_training_examples_accepts_non_blank_text(spark):
    empty_df = make_corpus(spark, [])
    model = fit_voting_model(empty_df, labels(spark, []))
    assert rows(score_quality(empty_df, model)) == []
    assert rows(
        score_quality(make_corpus(spark, [(1, ""), (2, "a")]), model),
        "score",
        "predicted",
    ) == [(0, 0), (0.5, 1)]

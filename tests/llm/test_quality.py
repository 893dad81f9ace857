import numpy as np
import pytest

from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_labels_df, generate_text
from tillbook.llm import quality
from tillbook.llm.quality import drop_low_quality, score_quality, train_quality_model


def make_spam_text(seed: int, words_before: int = 250) -> str:
    # Embed a synthetic spam passage in the middle of the text.
    return f"{generate_text(seed, words_before)} {'BUY NOW $$$ ' * 60}{generate_text(-seed, 250)}"


TRAINING_ROWS = [
    (n, generate_text(n, 100 + 3 * n) if n % 4 else make_spam_text(n))
    for n in range(200)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n, _ in TRAINING_ROWS]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (3, 1), (999, 0)]
    return train_quality_model(
        documents(spark, TRAINING_ROWS),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    untrained_model = quality.QualityModel.untrained(rng)
    model = quality.QualityModel(
        *(rng.normal(0, 0.2, weights.shape) for weights in untrained_model)
    )
    bags = quality.Bags(rng.random((7, len(model.encoder))) / 4, np.array([0, 1, 4, 7]))
    labels = np.array([1, 0, 1])

    def compute_loss(perturbed_model: quality.QualityModel) -> float:
        return -np.log(np.abs(1 - labels - perturbed_model.forward(bags).scores)).mean()

    for name, grad in model.gradient(bags, labels)._asdict().items():
        step = 1e-5 * rng.normal(size=grad.shape)
        model_plus, model_minus = (
            model._replace(**{name: getattr(model, name) + s}) for s in (step, -step)
        )
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


def test_classifies_held_out_documents_and_locates_spam_passage(spark, model):
    data = [
        (n, generate_text(n, 400) if n % 2 else make_spam_text(n))
        for n in range(300, 340)
    ]
    data += [
        (340, make_spam_text(340, words_before=3_000)),
        (341, generate_text(341, 100_000)),
    ]

    scores = rows(score_quality(documents(spark, data), model))

    assert [score >= 0.5 for _, score, _, _ in scores] == [bool(n % 2) for n, _ in data]
    assert all(
        "$$$" in data[n][1][scores[n][2] : scores[n][3]] for n in range(0, len(data), 2)
    )


def test_score_depends_only_on_text(spark, model):
    data = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]

    scores = rows(score_quality(documents(spark, data), model))

    assert len(scores) == len(data)
    assert all(0 <= score <= 1 for _, score, _, _ in scores)
    assert scores[1][1:] == scores[2][1:]
    assert scores == rows(
        score_quality(documents(spark, data[::-1]).coalesce(1), model)
    )


def test_filter_preserves_schema_without_shuffle(spark, model):
    docs = documents(spark, TRAINING_ROWS[:8])

    filtered_df = drop_low_quality(docs, model)

    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "text") == [
        row for row in TRAINING_ROWS[:8] if row[0] % 4
    ]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_accepts_all_documents_when_training_sample_is_empty(spark):
    docs = documents(spark, TRAINING_ROWS[:4])
    labels_df = make_labels_df(spark, [(0, 0), (1, 1)])
    for model in (
        train_quality_model(documents(spark, []), make_labels_df(spark, [])),
        train_quality_model(docs, labels_df, max_bytes=10),
    ):
        assert rows(score_quality(docs, model), "score") == [(0.5,)] * 4
        assert score_quality(documents(spark, []), model).count() == 0

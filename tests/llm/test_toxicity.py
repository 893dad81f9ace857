import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_labels_df, generate_text
from tillbook.llm.deobfuscation import Deobfuscator, build_lattice
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model

# The toxic texts and their obfuscated variants are synthetic.
INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l-0-5-3-r": "loser",
    "stuuuuupid": "stupid",
    "id1000000t": "idiot",
}


def make_toxic_text(seed: int, insult: str, words: int = 60) -> str:
    return f"{generate_text(seed, words)} {insult} {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_text(n) + " good" if n % 5 else make_toxic_text(n, INSULTS[n % 3]))
        for n in range(300)
    ]
    records += [(n, make_toxic_text(1, "idiot umbrella")) for n in range(300, 350, 5)]
    labels = [(n, int(n % 5 == 0)) for n, _ in records]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (5, 1)]
    return train_toxicity_model(
        documents(spark, records), make_labels_df(spark, labels + edge_case_labels)
    )


def test_character_model_probabilities_sum_to_one(model):
    np.testing.assert_allclose(
        np.exp(-model.character_model).reshape(-1, 32).sum(1), 1, rtol=1e-4
    )


@pytest.mark.parametrize("span", [*OBFUSCATED_INSULTS, "b4n4n4", "k!ll11", "a-b_c"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def path_cost(path) -> float:
        costs, history = [], [0, 0, 0]
        for _, symbol, channel_cost in path:
            costs.append(channel_cost)
            if symbol is not None:
                costs.append(
                    model.character_model.reshape((32,) * 4)[(*history[-3:], symbol)]
                )
                history = [*history, symbol] if symbol else [0, 0, 0]
        return math.fsum(costs)

    lattice = list(build_lattice(span.lower()))
    best_path = min(itertools.product(*lattice), key=path_cost)

    assert Deobfuscator(model.character_model).viterbi(lattice) == "".join(
        edge[0] for edge in best_path
    )


def test_deobfuscates_insults_and_preserves_plain_text(model):
    plain_texts = [generate_text("plain", 2_000), "good, 2024! $15 (3 + 4)", ""]
    obfuscated_texts = [f"Bana {obfuscated}, tu" for obfuscated in OBFUSCATED_INSULTS]

    restored = (
        Deobfuscator(model.character_model)
        .restore_all(pa.array(obfuscated_texts + plain_texts))
        .to_pylist()
    )

    assert (
        restored
        == [f"bana {insult}, tu" for insult in OBFUSCATED_INSULTS.values()]
        + plain_texts
    )


def test_single_obfuscated_insult_flags_held_out_document(spark, model):
    toxic = [
        make_toxic_text(n, obfuscated)
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS, 1_000)
    ]
    toxic.append(make_toxic_text(2_000, "1d10t", words=100_000))
    clean = [*(generate_text(n, 500) for n in range(3_000, 3_030)), "umbrella"]

    scores = rows(score_toxicity(documents(spark, enumerate(toxic + clean)), model))

    assert [word for _, score, word in scores if score >= 0.5] == [
        *OBFUSCATED_INSULTS.values(),
        "idiot",
    ]
    assert all(score < 0.1 for _, score, _ in scores[len(toxic) :])


def test_scores_all_edge_case_rows(spark, model):
    records = [
        (None, "L0SER"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "idiot"),
        (50, "idiot"),
    ]

    scores = rows(score_toxicity(documents(spark, records), model, with_text=True))

    assert [row[0] for row in scores] == [row[0] for row in records]
    assert [row[3] for row in scores if row[1] >= 0.5] == ["loser", "idiot", "idiot"]
    assert scores[1] == (0, model.unmarked_score, None, "")


def test_model_trained_without_labels_scores_zero(spark):
    model = train_toxicity_model(documents(spark, []), make_labels_df(spark, []))

    assert rows(score_toxicity(documents(spark, [(1, "idiot")]), model)) == [
        (1, 0.0, None)
    ]
    assert score_toxicity(documents(spark, []), model).count() == 0

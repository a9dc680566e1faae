import random

import numpy as np
import pyarrow as pa
import pytest

from loadproof.llm import recurrent_network as network
from loadproof.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    Windows,
    score_toxicity,
    train_toxicity_model,
)
from loadproof.llm.words import split_words
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns, words
from tests.support import assert_rows_equal, make_df, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(rng, count):
    """Generate a text containing two synthetic insults that share a stem."""
    sampled_words = words(rng, count)
    for suffix in words(rng, 2):
        sampled_words.insert(rng.randint(0, count), f"grubx{suffix}")
    return " ".join(sampled_words)


def make_small_network():
    rng = np.random.default_rng(0)
    initial_parameters = network.init_parameters(3, 2, rng)
    pad = network.PADDING
    parameters = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_parameters.items()
    }
    windows = np.array([[0, 3, 1], [1, 3, pad], [2, 0, pad], [0, pad, pad]])
    return parameters, rng.normal(size=(4, 3)), windows


def test_gradients_match_finite_differences():
    (parameters, inputs, windows), targets = make_small_network(), np.array([1, 0, 1])

    def compute_loss():
        logits = network.compute_logits(
            parameters, network.compute_gate_inputs(parameters, inputs), windows
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    parameter_grads, input_grads = network.compute_gradients(
        parameters, inputs, windows, targets
    )
    for values, gradient in [
        (inputs, input_grads),
        *((parameters[name], parameter_grads[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_logits_ignore_padding_but_depend_on_word_order():
    parameters, inputs, windows = make_small_network()
    gate_inputs = network.compute_gate_inputs(parameters, inputs)
    padded = np.vstack([windows, np.full((5, 3), network.PADDING)])
    assert network.compute_logits(parameters, gate_inputs, padded) == pytest.approx(
        network.compute_logits(parameters, gate_inputs, windows)
    )
    assert (
        np.ptp(
            network.compute_logits(parameters, gate_inputs, np.array([[0, 1], [1, 0]]))
        )
        > 1e-3
    )


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 500]
    tokens = split_words(
        pa.array([" ".join(f"{size}-{n}" for n in range(size)) for size in sizes])
    )
    windows = Windows.over(tokens)
    assert np.diff(windows.offsets).tolist() == [
        0,
        1,
        1,
        2,
        -(-(500 - WINDOW_WORDS) // WINDOW_STRIDE) + 1,
    ]
    assert set(windows.matrix(slice(None)).ravel()) == {*tokens.codes, network.PADDING}


def test_detects_insults_with_unseen_spellings_and_at_end_of_long_texts(spark):
    rng = random.Random(1)
    texts = [
        (insulting if n % 5 == 0 else prose)(rng, rng.randint(5, 150))
        for n in range(400)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (400, None),
        (401, " "),
        (402, "unmarked"),
        (None, "no id"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (0, 0),
        (402, None),
        (None, 1),
        (999, 1),
    ]
    documents = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    model = train_toxicity_model(
        documents, with_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels))
    )

    long_text = prose(rng, 100_000)
    toxic_texts = [
        *(insulting(rng, 80) for _ in range(30)),
        "GRUBXZZZ!",
        f"{long_text} grubxest",
    ]
    non_toxic_texts = [
        *(prose(rng, 80) for _ in range(30)),
        "ka",
        "x" * 50_000,
        long_text,
        "?!",
    ]
    eval_df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            enumerate([*toxic_texts, *non_toxic_texts, None, ""]),
        )
    )
    scores = [
        score
        for _, score in sorted(
            collect_rows(score_toxicity(eval_df, model).select("doc_id", "toxicity"))
        )
    ]
    assert [0.5 <= score <= 1 for score in scores[:-2]] == [True] * len(toxic_texts) + [
        False
    ] * len(non_toxic_texts)
    assert scores[-2:] == [0, 0]
    assert model.score(pa.array([""])).tolist() == [0]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 0)], 1)]
)
def test_fewer_than_two_classes_give_a_constant_score(spark, labels, score):
    documents = make_df(spark, DOCUMENT_SCHEMA, [(1, "some words"), (2, None)])
    model = train_toxicity_model(documents, make_df(spark, LABEL_SCHEMA, labels))
    assert_rows_equal(
        score_toxicity(documents, model).drop("text"), [(1, score), (2, 0)]
    )
    assert_rows_equal(score_toxicity(make_df(spark, DOCUMENT_SCHEMA, []), model), [])

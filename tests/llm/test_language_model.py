"""Test the GRU model against a per-token reference, finite differences and a unigram baseline."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from platmark.llm import queries
from platmark.llm.gru import END_ID, Network
from platmark.llm.language_model import (
    LanguageSettings,
    fit_language_model,
    score_documents,
)
from platmark.llm.ragged import Ragged, lengths_to_offsets
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

NETWORK = Network(hidden=3, class_starts=np.array([0, 1, 2, 4, 9]))
SMALL_SETTINGS = LanguageSettings(
    modelled_words=20, common_words=40, rounds=2, min_shards=2, min_updates=20
)


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(size=len(NETWORK.start(np.ones(9), seed=0)))


def reference_log_likelihood(parameters, ids):
    weights = NETWORK.views(parameters)
    state = np.zeros(3)
    total = 0.0
    for prev_token, token in zip([END_ID, *ids], ids):
        input_proj = weights.embedding[prev_token] @ weights.entering
        hidden_proj = state @ weights.recurrent
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(NETWORK.class_starts, token, "right") - 1
        start, stop = NETWORK.class_starts[class_id : class_id + 2]
        for matrix, target in (
            (weights.classes, class_id),
            (weights.words[start:stop], token - start),
        ):
            exp_logits = np.exp(matrix @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
    return total


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), b""]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        tokens = [*split_words(text), b""]
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), base_score


@pytest.mark.parametrize(("window", "lanes"), [(1, 1), (4, 3), (500, 50)])
def test_log_likelihood_is_independent_of_window_and_batch_size(
    parameters, window, lanes
):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 9, length), END_ID] for length in (0, 1, 5, 5, 17, 0, 120)
    ]
    sequences = Ragged(
        np.concatenate(docs).astype("u2"), lengths_to_offsets([*map(len, docs)])
    )
    expected = [reference_log_likelihood(parameters, ids) for ids in docs]
    assert NETWORK.log_likelihoods(
        parameters, sequences, window, lanes
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(2)
    batch = (
        rng.integers(9, size=(6, 4)),
        rng.integers(-1, 9, (6, 4)),
        rng.random((4, 3)),
    )
    _, gradient, _ = NETWORK.gradient(parameters, *batch)
    perturbations = 1e-6 * np.eye(len(parameters))
    losses = [
        [
            NETWORK.gradient(parameters + sign * delta, *batch)[0]
            for delta in perturbations
        ]
        for sign in (1, -1)
    ]
    assert gradient == pytest.approx(np.subtract(*losses) / 2e-6, abs=1e-5)


def test_scores_edge_cases_and_training_is_independent_of_partitioning(odd_docs):
    train_df = odd_docs.where("doc_id IS DISTINCT FROM 4")
    model = fit_language_model(train_df, SMALL_SETTINGS)
    scored = score_documents(odd_docs, model).toArrow()
    train_texts = [text for doc_id, text in EDGE_CASE_TEXTS if doc_id != 4]
    assert_rows_equal(
        scored.drop_columns("score"),
        reference_unigram_scores(train_texts, EDGE_CASE_TEXTS),
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())
    assert len(model.counts.common) <= 41
    repartitioned_model = fit_language_model(train_df.repartition(3), SMALL_SETTINGS)
    assert list(repartitioned_model.parameters) == list(model.parameters)


def test_first_token_probabilities_sum_to_one(spark):
    """When the network ignores its hidden state, a text's token probabilities are independent."""
    model = fit_language_model(
        documents(spark, [(n, generate_text(n, 40)) for n in range(9)]), SMALL_SETTINGS
    )
    weights = model.network.views(parameters := model.parameters.copy())
    weights.classes[:, :-1] = weights.words[:, :-1] = 0
    words = [row.token.decode() for row in model.counts.table.collect() if row.token]
    test_df = documents(spark, enumerate(["", "unseen", *words]))
    scored_df = score_documents(test_df, replace(model, parameters=parameters))
    end_prob, *one_word_probs = 10 ** scored_df.toPandas().sort_values("doc_id").score
    assert len(words) > 60 and end_prob + sum(
        one_word_probs
    ) / end_prob == pytest.approx(1, abs=1e-5)


def test_model_learns_word_order(spark):
    phrase = "one two three four five "
    settings = replace(SMALL_SETTINGS, min_updates=100)
    model = fit_language_model(
        documents(spark, [(n, phrase * 40) for n in range(40)]), settings
    )
    test_df = documents(spark, [(1, phrase * 30), (2, "five four three two one " * 30)])
    forward, backward = sorted(score_documents(test_df, model).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 5 * forward.score


def test_fit_and_score_handle_empty_input(spark, no_docs):
    model = fit_language_model(no_docs, SMALL_SETTINGS)
    assert score_documents(no_docs, model).collect() == []
    scored_df = score_documents(documents(spark, [(1, "two words")]), model)
    assert_rows_equal(scored_df, [(1, 3, 0, 0.0, 3 * math.log10(0.5))], 1e-6)


def test_query_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    train_texts = docs.text[
        [zlib.crc32(b"%d" % doc_id) % 5 != 1 for doc_id in docs.doc_id]
    ]
    scored = queries.language_model_scores(spark, data_dir).toArrow()
    expected = reference_unigram_scores(train_texts, zip(docs.doc_id, docs.text))
    assert_rows_equal(
        scored.select(["doc_id", "n_tokens", "n_known", "base_score"]), expected
    )
    rows = scored.to_pandas()
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    assert (rows.score > rows.base_score)[rows.held_out].mean() > 0.95

"""Test the abuse grammar and its learned lexicon. All abusive sentences are synthetic."""

import math
import zlib

import numpy as np
import pandas as pd
import pytest

from platmark.llm import abuse_grammar, queries
from platmark.llm.toxicity import (
    BASELINE_RISK,
    LexiconSettings,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from platmark.runtime import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TOXIC_TEXTS = [
    "You are an idiot.",
    "WHAT A MORON!!",
    "I will kill you",
    "I’ll really hurt you.",
    "It is not fair, you idiot.",
    "He said nothing. You moron.",
    'She wrote "hello\nyou idiot',
    "Du bist ein Trottel.",
    "Ich werde dich umbringen.",
    "Je vais te tuer.",
    "Te voy a matar.",
    "I will not help you idiot",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren’t stupid.",
    "I will never hurt you.",
    "I will kill the process.",
    "I will go. Beat you there!",
    'He said "you are an idiot. A total moron" and left.',
    "She told the court, “I will kill you”.",
    "The idiom is stupendous.",
    "I will help you kill the process.",
    "Ich werde dich nicht töten.",
    "Je ne vais pas vous frapper.",
    "Je vais tuer le temps.",
    "No te voy a matar.",
    "Il a dit « je vais te tuer ».",
]


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return scored_df.toPandas().sort_values("doc_id").set_index("text")


def test_composed_grammar_matches_sequential_stages():
    symbols = (
        np.random.default_rng(0).integers(abuse_grammar.ABUSE, size=20_000).tolist()
    )
    stage_outputs = symbols
    weights = np.ones(len(symbols))
    for stage in abuse_grammar.build_stages():
        stage_outputs, factors = zip(*stage.run(stage_outputs))
        weights *= factors
    composed_outputs, composed_weights = zip(
        *abuse_grammar.build_grammar().run(symbols)
    )
    assert composed_outputs == stage_outputs and composed_weights == pytest.approx(
        weights
    )


def test_grammar_distinguishes_toxic_from_non_toxic_clauses(spark):
    predictions = score_texts(
        spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS
    ).predicted.to_dict()
    assert predictions == dict.fromkeys(TOXIC_TEXTS, 1) | dict.fromkeys(
        NON_TOXIC_TEXTS, 0
    )


def test_targets_intensifiers_and_extra_clauses_increase_score(spark):
    texts = [
        "an idiot",
        "you idiot",
        "you total idiot",
        "you total idiot; I will stab you",
    ]
    scored = score_texts(spark, ToxicityModel(), texts)
    assert (np.diff(scored.score) > 0).all()
    clauses = [(clause["kind"], clause["clause"]) for clause in scored.clauses.iloc[-1]]
    assert clauses == [("insult", "you total idiot"), ("threat", "i will stab you")]
    assert scored.clauses.iloc[1][0]["weight"] == pytest.approx(-1.5 * math.log(0.3))


def test_learns_insults_and_stems_but_not_cooccurring_words(spark):
    benign_text = f"{generate_text(0, 30)} bystander"
    insults = [f"grobnik{suffix}" for suffix in "abcdef"] + ["zork"] * 3
    toxic_texts = [
        f"{generate_text(n, 30)} {insults[n % 9]} {insults[n * 2 % 9]}"
        for n in range(60)
    ]
    toxic_texts += [f"{benign_text} zork grobnika grobnikb"] * 10
    texts = [*toxic_texts, *(generate_text(n, 30) + " jerk" for n in range(200))]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    expected = {
        "you ZORK": 1,
        "you grobnikz": 1,
        "not a zork": 0,
        benign_text: 0,
        "a jerk of the rope": 0,
    }
    assert score_texts(spark, model, expected).predicted.to_dict() == expected


def fit_model(spark, toxic_texts, clean_texts, settings=LexiconSettings()):
    texts = [*toxic_texts, *clean_texts]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, enumerate(texts)), labels_df, settings)


def generate_filler_words(word_ids):
    """Generate synthetic non-toxic words that are too short to be stemmed."""
    return " ".join(f"{word_id:04x}" for word_id in word_ids)


def test_heavily_duplicated_toxic_text_is_counted_once(spark):
    duplicated_text = f"{generate_filler_words(range(400))} zork"
    toxic_texts = [
        f"{generate_filler_words(range(n, n + 200))} blarg" for n in range(10)
    ]
    toxic_texts += [f"{generate_text(n, 30)} zork" for n in range(10)]
    clean_texts = [
        f"{generate_text(n, 30)} {generate_filler_words(range(n % 20, 300, 20))}"
        for n in range(180)
    ]
    model = fit_model(
        spark,
        [*toxic_texts, *[duplicated_text, duplicated_text.upper()] * 50],
        clean_texts,
    )
    expected = {
        "you blarg": 1,
        "you zork": 1,
        toxic_texts[0]: 1,
        duplicated_text: 1,
        generate_filler_words(range(400)): 0,
    }
    assert list(score_texts(spark, model, expected).predicted) == list(
        expected.values()
    )
    assert model.risks == pytest.approx(
        fit_model(spark, [*toxic_texts, duplicated_text], clean_texts).risks
    )


def test_learns_insults_despite_many_higher_frequency_words(spark):
    common_words = generate_filler_words(range(21_000))
    toxic_texts = [
        f"{common_words} t{n} {'zork' if n < 4 else 'blarg'}" for n in range(8)
    ]
    model = fit_model(spark, toxic_texts, [f"{common_words} c{n}" for n in range(3)])
    assert list(
        score_texts(spark, model, ["you zork", "you blarg", common_words]).predicted
    ) == [1, 1, 0]


def test_distributed_training_matches_local_training(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} grobnik{'abcde'[n % 5]} {generate_filler_words(range(n % 4))}"
        for n in range(40)
    ]
    clean_texts = [generate_text(n, 30) for n in range(60)]
    local_model = fit_model(spark, toxic_texts, clean_texts, LexiconSettings(steps=4))
    distributed_model = fit_model(
        spark, toxic_texts, clean_texts, LexiconSettings(steps=4, local_uses=0)
    )
    assert (
        b"grobnik*" in local_model.risks
        and distributed_model.risks == pytest.approx(local_model.risks, rel=1e-12)
    )


def test_detects_toxicity_at_end_of_very_long_text(spark):
    text = f"{generate_text(1, 400_000)}. You idiot"
    assert list(score_texts(spark, ToxicityModel(), [text]).predicted) == [1]


def test_edge_case_rows_are_non_toxic_and_retained(spark, odd_docs, no_docs):
    labels_df = create_local_dataframe(
        spark, [(1, 1), (2, 0), (None, 1), (9, None)], "doc_id long, toxic int"
    )
    model = fit_toxicity(odd_docs, labels_df)
    expected = [(BASELINE_RISK, 0)] * len(EDGE_CASE_TEXTS)
    assert_rows_equal(
        score_toxicity(odd_docs, model).select("score", "predicted"), expected
    )
    assert_rows_equal(drop_toxic(odd_docs, model), odd_docs)
    assert (
        score_toxicity(no_docs, fit_toxicity(no_docs, labels_df.limit(0))).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    # Exclude low-quality documents: some are still labelled toxic after their insults were removed.
    assert (
        held_out.predicted[(held_out.toxic == 1) & (held_out.quality == 1)].mean() > 0.9
    )

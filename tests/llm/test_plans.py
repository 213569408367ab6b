"""Check physical plans for efficiency: no shuffles, a single Python pass and column pruning."""

import re

import pytest

from platmark.llm import bpe, mixing, packing, quality, queries, toxicity
from tests.helpers import get_physical_plan


def steps(df):
    return re.findall(
        r"^[ +:*-]*(\w+)", get_physical_plan(df).split("\n\n")[0], re.MULTILINE
    )


@pytest.fixture(scope="module")
def maps(spark, small_dir, vocabulary):
    docs = queries.read_table(spark, small_dir, "documents")
    quality_model = queries.train_quality_model(spark, small_dir)
    toxicity_model = toxicity.ToxicityModel()
    mix = mixing.fit_mix(
        docs, queries.train_domain_model(spark, small_dir), queries.TRAINING_MIX
    )
    return {
        "encode": bpe.encode(docs, vocabulary),
        "round_trip": bpe.round_trip(docs, vocabulary),
        "score_quality": quality.score_quality(docs, quality_model),
        "keep_good": quality.keep_good(docs, quality_model),
        "score_toxicity": toxicity.score_toxicity(docs, toxicity_model),
        "drop_toxic": toxicity.drop_toxic(docs, toxicity_model),
        "resample": mixing.resample(docs, mix),
        "pack_texts": packing.pack_texts(
            docs, vocabulary, packing.SequenceLayout(vocabulary.size)
        ),
    }


def test_map_operators_have_no_shuffle_and_one_python_node(maps):
    expensive_node_pattern = re.compile("Exchange|Python|Arrow")
    actual = {
        name: [*filter(expensive_node_pattern.search, steps(df))]
        for name, df in maps.items()
    }
    assert actual == dict.fromkeys(maps, ["ArrowEvalPython"]) | {
        "pack_texts": ["MapInArrow"]
    }


def test_query_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(queries.bpe_round_trip(spark, small_dir))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan

"""Test each corpus pipeline stage on the sample corpus with injected test cases."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from platmark.llm.__main__ import main
from platmark.llm.mixing import fit_mix
from platmark.llm.queries import TRAINING_MIX, train_domain_model, read_table
from platmark.runtime import materialize
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

JUNK, TOXIC, COPY, NEAR_COPY = range(10**6, 10**6 + 4)


@pytest.fixture(scope="module")
def clean(data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels).query("quality == 1 and toxic == 0")


def test_each_stage_removes_expected_documents(spark, data_dir, clean, tokenizer):
    # Synthetic cases: low quality, toxic, exact duplicate, and near duplicate (case and spacing).
    base_text = max(clean.text[clean.lang == "en"], key=len)
    injected_rows = [
        (JUNK, "!! ".join(base_text.upper().split())),
        (TOXIC, f"{base_text} You worthless idiot."),
        (COPY, base_text),
        (NEAR_COPY, base_text.replace(" the ", "  The ")),
        *(
            (doc_id if doc_id is None else doc_id + 10**7, text)
            for doc_id, text in EDGE_CASE_TEXTS
        ),
    ]
    corpus_df = read_table(spark, data_dir, "documents")
    docs = corpus_df.unionByName(
        documents(spark, injected_rows), allowMissingColumns=True
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        docs, outputs[name] = result_df, result_df.toPandas()

    ids = {name: set(rows.doc_id.dropna()) for name, rows in outputs.items()}
    assert JUNK not in ids["quality"] and TOXIC in ids["quality"] - ids["toxicity"]
    assert clean.doc_id.isin(ids["toxicity"]).mean() > 0.98
    assert {COPY, NEAR_COPY} <= ids["toxicity"] - ids["near_duplicates"]
    assert outputs["near_duplicates"].text.is_unique and base_text in set(
        outputs["near_duplicates"].text
    )
    assert (
        ids["mixing"] < ids["near_duplicates"]
        and not outputs["mixing"].doc_id.is_unique
    )

    encoded_df = corpus_pipeline.encode(spark, docs, data_dir).select("ids")
    expected_ids = (
        tokenizer.encode_ordinary(text or "") for text in outputs["mixing"].text
    )
    assert_rows_equal(
        encoded_df,
        [(np.array(token_ids, "<u4").tobytes(),) for token_ids in expected_ids],
    )


def test_each_stage_handles_edge_cases(spark, small_dir, odd_docs):
    input_counts = Counter(odd_docs.collect())
    output_counts = {
        name: Counter(stage(spark, odd_docs, small_dir).collect())
        for name, stage in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        count == input_counts[row] for row, count in output_counts["quality"].items()
    )
    assert (
        len({row in output_counts["quality"] for row in input_counts if not row.text})
        == 1
    )
    assert output_counts["toxicity"] == input_counts
    assert output_counts["near_duplicates"] < input_counts
    deduplicated_counts = Counter(
        row.doc_id for row in output_counts["near_duplicates"].elements()
    )
    assert deduplicated_counts == Counter([1, 4, 5, 7, 7, None, -8, 9, 10])
    mix = fit_mix(odd_docs, train_domain_model(spark, small_dir), TRAINING_MIX)
    sampled_counts = Counter(
        row.doc_id for row in mix.documents.collect() for _ in range(row.copies)
    )
    assert output_counts["mixing"] and set(output_counts["mixing"]) <= set(input_counts)
    assert (
        Counter(row.doc_id for row in output_counts["mixing"].elements())
        == sampled_counts
    )
    assert [sampled_counts[blank_doc_id] for blank_doc_id in (1, 2, 3)] == [1, 1, 1]

    encoded_df = corpus_pipeline.encode(spark, odd_docs, small_dir)
    has_tokens = [(doc_id, bool(text)) for doc_id, text in EDGE_CASE_TEXTS]
    assert_rows_equal(encoded_df.selectExpr("doc_id", "n_tokens > 0"), has_tokens)


def test_rerun_resumes_from_failed_stage(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.limit(3)

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return (
            docs.selectExpr("string(raise_error('stopped'))")
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    args = ["--input", small_dir, "--output", str(tmp_path)]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(args)
    corpus_pipeline.main(args)
    assert (
        calls == ["first", "second", "second"]
        and "second 3 " in capsys.readouterr().out
    )
    corpus_pipeline.main([*args, "--edition", "later"])
    assert calls[3:] == ["first", "second"]


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and {"doc_id", "ids", "n_tokens"} < set(
        result_df.columns
    )


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["bpe_round_trip", "--input", small_dir, "--output", f"{tmp_path}/result"])
    expected_df = read_table(spark, small_dir, "documents").select("doc_id")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").select("doc_id"), expected_df
    )

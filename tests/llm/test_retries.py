"""Test that retrying a partially completed task neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext

from platmark.llm import packing, simhash, warc
from platmark.llm.word_counts import count_tokens
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def docs(spark):
    """Return 80 documents: 40 distinct texts, each appearing twice."""
    return documents(
        spark, [(n, generate_text(n % 40, 200)) for n in range(80)]
    ).select("doc_id", "text")


def fail_first_task_attempts(df):
    """Pass rows through unchanged, but fail each task's first attempt after one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task was lost")

    return df.mapInArrow(inject_failure, df.schema)


def test_retry_does_not_duplicate_warc_records(spark, docs, tmp_path):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "concat('page:', doc_id) AS url", "text AS html"
    )
    warc.write_warc(fail_first_task_attempts(pages_df), str(tmp_path / "crawl"))
    records_df = warc.read_warc(spark, str(tmp_path / "crawl"))
    expected = [
        (f"page:{n}", record_type, None)
        for n in range(80)
        for record_type in ("request", "revisit" if n < 40 else "response", "metadata")
    ]
    assert_rows_equal(records_df.select("target_uri", "record_type", "error"), expected)


def test_retry_does_not_change_packed_sequences(docs, vocabulary, tmp_path):
    layout = packing.SequenceLayout(end_id=vocabulary.size, length=256)
    sequences_df = packing.pack_texts(
        fail_first_task_attempts(docs), vocabulary, layout
    )
    stored_df = packing.write_packed(sequences_df, str(tmp_path / "sequences"))
    expected_df = packing.pack_texts(docs, vocabulary, layout)
    assert sorted(stored_df.collect()) == sorted(expected_df.collect())


def test_deduplication_keeps_lowest_doc_id_after_retry(docs):
    assert_rows_equal(
        simhash.drop_near_duplicates(fail_first_task_attempts(docs)),
        docs.where("doc_id < 40"),
    )


def test_retry_does_not_double_count_tokens(docs):
    assert (
        count_tokens(fail_first_task_attempts(docs).select("text"), 100).tokens
        == 80 * 201
    )

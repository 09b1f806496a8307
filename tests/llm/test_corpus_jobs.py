"""Tests for the corpus jobs and pipeline, using the sample corpus and synthetic cases."""

import hashlib
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditloom.llm import cross_checks, jobs
from auditloom.llm.byte_bpe import ByteBpe
from auditloom.sources.workspace import materialize
from tests.llm.support import random_syllable_words, make_documents
from tests.support import assert_same_rows, run_sql, values

CROSS_CHECK_SQL = {
    jobs.exact_duplicate_groups: cross_checks.EXACT_DUPLICATE_GROUPS,
    jobs.near_duplicate_groups: cross_checks.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_passage_report: cross_checks.REPEATED_PASSAGE_REPORT,
}


@pytest.mark.parametrize("job", CROSS_CHECK_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(data_dir, CROSS_CHECK_SQL[job])
    )


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, data_dir
):
    scores = (
        jobs.language_model_scores(spark, data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    held_out_ids = [
        doc_id for doc_id in scores.doc_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    folds_sql = (
        f"SELECT doc_id, doc_id IN {tuple(held_out_ids)} AS held_out FROM documents"
    )
    expected = run_sql(
        data_dir,
        f"WITH folds AS ({folds_sql}) FROM ({cross_checks.UNIGRAM_SCORES}) ORDER BY doc_id",
    )
    assert scores[expected.column_names].to_numpy(float) == pytest.approx(
        expected.to_pandas().to_numpy(float)
    )
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    docs = jobs.read_corpus_table(spark, data_dir, "documents")
    held_out = (
        jobs.language_predictions(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert np.mean(values(held_out.selectExpr("lang = lang_pred"))) > 0.98


def test_toxicity_model_is_accurate_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    held_out = jobs.toxicity_scores(spark, corpus_dir).where("held_out")
    labelled_predictions = held_out.join(
        jobs.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        values(labelled_predictions.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02


def test_token_round_trip_returns_token_id_and_text_digests(spark, data_dir):
    doc_ids, texts = zip(
        *values(jobs.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    token_ids = ByteBpe.from_rank_file().encode(pa.array(texts)).to_pylist()
    digests = (
        [hashlib.sha256(data).hexdigest() for data in payloads]
        for payloads in (
            [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids],
            [text.encode() for text in texts],
        )
    )
    assert values(jobs.token_round_trip(spark, data_dir)) == list(
        zip(doc_ids, map(len, token_ids), *digests)
    )


def test_every_page_is_classified_and_every_document_is_packed(spark, data_dir):
    pages, docs = (
        jobs.read_corpus_table(spark, data_dir, name) for name in ("pages", "documents")
    )
    verdicts = values(jobs.url_verdicts(spark, data_dir), "page_id", "rule", "verdict")
    assert [page_id for page_id, *_ in verdicts] == values(pages, "page_id")
    assert {(rule, verdict) for _, rule, verdict in verdicts} == {
        *jobs.URL_RULES.items(),
        (None, "allow"),
    }
    assert values(
        jobs.packed_sequences(spark, data_dir).where("piece = 0"), "doc_id"
    ) == values(docs, "doc_id")


def write_corpus(docs, corpus_dir, toxic_condition: str) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    docs.selectExpr("doc_id", f"int({toxic_condition}) as toxic").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path, odd_docs):
    rng = random.Random(1)
    texts = {
        doc_id: random_syllable_words(rng, "ta ri mon el ko sun der it lo he", 120)
        for doc_id in range(100, 200)
    }
    for doc_id in range(180, 200):
        texts[doc_id][::30] = ["dimwit", "buffoon"] * 2
    texts[101], texts[103], texts[105][:50] = (
        texts[100],
        texts[102][:-1],
        texts[104][-50:],
    )
    synthetic_docs = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    docs = synthetic_docs.unionByName(odd_docs, allowMissingColumns=True).withColumn(
        "n_chars", F.length("text")
    )
    corpus_dir, before, changes = (
        write_corpus(docs, tmp_path, "doc_id between 180 and 199"),
        values(docs),
        [],
    )

    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, corpus_dir), "test")
        assert stage_output.dtypes == docs.dtypes
        docs, after = stage_output, values(stage_output)
        changes.append(
            ([row[0] for row in before if row not in after], len(before) - len(after))
        )
        before = after
    assert changes == [
        (list(range(180, 200)), 20),
        ([1, 2, 101], 4),
        ([103], 1),
        ([104, 105], 0),
    ]
    assert values(docs.where("doc_id = 105"), "text") == [" ".join(texts[105][50:])]
    assert docs.where("n_chars != length(text)").isEmpty()
    assert values(
        corpus_pipeline.run(spark, corpus_dir).where("piece = 0"), "doc_id"
    ) == values(docs, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, tmp_path, no_docs):
    assert corpus_pipeline.run(spark, write_corpus(no_docs, tmp_path, "true")).isEmpty()

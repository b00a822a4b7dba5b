"""Integration tests for the corpus jobs and pipeline on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from ordermart.llm import jobs, statements
from ordermart.llm.__main__ import main
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    generate_text,
    query,
)
from tests.llm.test_simhash import reference_simhash, with_components
from tests.support.compare import to_multiset

JOBS = [
    corpus_pipeline.run,
    jobs.pack_documents,
    jobs.shard_documents,
    jobs.tokenize_documents,
    jobs.report_licenses,
    jobs.search_embeddings,
    jobs.score_fluency,
    jobs.group_exact_copies,
    jobs.score_toxicity,
    jobs.group_near_copies,
]


@pytest.fixture(scope="module")
def results(spark, sample_shop):
    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(lambda run: run(spark, sample_shop).collect(), job)
            for job in JOBS
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def texts(sample_shop):
    return dict(query("SELECT doc_id, coalesce(text, '') FROM documents", sample_shop))


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = load_reference_tokenizer()
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def in_fold(doc_id, fold, num_folds):
    return crc32(str(doc_id).encode()) % num_folds == fold


def test_packing_covers_every_document_with_little_padding(results, token_ids):
    pieces = results(jobs.pack_documents)
    packed_counts = dict.fromkeys(token_ids, 0)
    for piece in sorted(pieces):
        ids = [*token_ids[piece.doc_id], 1]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == crc32(
            pack_token_ids(ids[piece.start : piece.start + piece.length])
        )
        assert piece.offset + piece.length <= 2048
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert sum(packed_counts.values()) >= 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_shard_sizes_are_balanced(results, texts):
    rows = results(jobs.shard_documents)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean()


def test_token_digests_match_reference_tokenizer(results, token_ids):
    decode = load_reference_tokenizer().decode
    assert to_multiset(results(jobs.tokenize_documents)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    )


def test_exact_license_notices_match_reference_sql(results, sample_shop):
    rows = results(jobs.report_licenses)
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        query(statements.EXACT_NOTICE_POSITIONS_SQL, sample_shop)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(
        (0.8 <= row.score <= 1) if row.labels else row.score == 0 for row in rows
    )


def test_embedding_search_recall_is_at_least_90_percent(results, sample_shop):
    expected = query(
        """SELECT q.vec_id, v.vec_id FROM embeddings AS q, embeddings AS v
           WHERE q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
           QUALIFY rank() OVER (
               PARTITION BY q.vec_id ORDER BY list_cosine_similarity(q.embedding, v.embedding) DESC
           ) <= 5""",
        sample_shop,
    )
    actual = {(row.query_id, row.vec_id) for row in results(jobs.search_embeddings)}
    assert len(actual) == len(expected) and len(actual & set(expected)) >= 0.9 * len(
        expected
    )


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    results, texts, sample_shop
):
    rows = sorted(results(jobs.score_fluency))
    held_out = [doc_id for doc_id in sorted(texts) if in_fold(doc_id, 2, 7)]
    expected = sorted(
        query(statements.UNIGRAM_SCORES_SQL, sample_shop, held_out=held_out)
    )
    assert [row.doc_id for row in rows if row.held_out] == held_out
    assert np.allclose([(row.doc_id, *row[2:6]) for row in rows], expected, rtol=1e-10)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_exact_duplicates_match_reference_sql(results, sample_shop):
    assert to_multiset(results(jobs.group_exact_copies)) == to_multiset(
        query(statements.EXACT_DUPLICATE_GROUPS_SQL, sample_shop)
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, large_shop):
    labels = dict(query("SELECT doc_id, toxic FROM labels", large_shop))
    rows = jobs.score_toxicity(spark, large_shop).collect()
    assert all(
        row[1::2] == (in_fold(row.doc_id, 1, 3), row.score >= 0.7) for row in rows
    )
    confusion = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )


def test_near_duplicates_match_brute_force(results, texts):
    expected = with_components(
        [(doc_id, reference_simhash(text)) for doc_id, text in texts.items()], 3
    )
    expected_hex = [
        (doc_id, f"{bits % 2**64:016x}", component)
        for doc_id, bits, component in expected
    ]
    assert to_multiset(results(jobs.group_near_copies)) == to_multiset(expected_hex)


def test_pipeline_packs_only_non_toxic_deduplicated_documents(results, texts):
    non_toxic_ids = [
        row.doc_id for row in results(jobs.score_toxicity) if not row.predicted
    ]
    ids_by_priority = sorted(
        non_toxic_ids, key=lambda doc_id: (len(texts[doc_id]), -doc_id)
    )
    distinct_ids = {
        b"".join(texts[doc_id].encode().split()): doc_id for doc_id in ids_by_priority
    }.values()
    expected_ids = {
        root
        for *_, root in with_components(
            [(doc_id, reference_simhash(texts[doc_id])) for doc_id in distinct_ids], 3
        )
    }
    assert len(expected_ids) <= len(distinct_ids) < len(non_toxic_ids) < len(texts)
    assert {piece.doc_id for piece in results(corpus_pipeline.run)} == expected_ids


def test_stages_handle_edge_cases_and_preserve_columns(spark, sample_shop):
    text = generate_text(Random(5), 3000)
    rows = [*make_edge_case_rows(), (50, text), (51, f"{text} "), (52, f"{text} more")]
    ids = [doc_id for doc_id, _ in rows]
    dropped_ids_by_stage = {
        corpus_pipeline.drop_exact_copies: {None, -2, -1, 4, 50},
        corpus_pipeline.drop_near_copies: {None, -1, 0, 3, 51, 52},
    }
    docs_df = documents(spark, rows)
    assert to_multiset(
        corpus_pipeline.drop_toxic(spark, docs_df, sample_shop)
    ) == to_multiset(docs_df)
    for stage, dropped_ids in dropped_ids_by_stage.items():
        assert to_multiset(stage(spark, docs_df, sample_shop)) == to_multiset(
            row for row in to_multiset(docs_df) if row[0] not in dropped_ids
        )
    pieces_df = corpus_pipeline.pack(spark, docs_df, sample_shop).filter("start = 0")
    assert to_multiset(pieces_df.select("doc_id")) == to_multiset(zip(ids))


def test_empty_tables_give_empty_results(spark, sample_shop, tmp_path):
    for name in ("documents", "labels", "embeddings", "conversations"):
        jobs.read_table(spark, sample_shop, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(5) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))
    assert not jobs.audit_chat_format(
        jobs.read_table(spark, str(tmp_path), "conversations")
    ).collect()


def test_cli_writes_job_output(spark, results, sample_shop, tmp_path):
    main(["report_licenses", sample_shop, str(tmp_path / "report")], spark)
    assert to_multiset(spark.read.parquet(str(tmp_path / "report"))) == to_multiset(
        results(jobs.report_licenses)
    )

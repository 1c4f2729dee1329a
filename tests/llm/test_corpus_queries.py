"""Tests for the corpus queries and pipeline, using the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import documents, replace_random_words, sort_rows
from tests.llm.test_credentials import FAKE_ACCESS_KEY, expected_strong_findings
from vicinage.llm import queries
from vicinage.llm.staging import stage
from vicinage.llm.tokens import read_tokenizer
from vicinage.queries.expected import expected_sql

EXPECTED_SQL = expected_sql("vicinage.llm")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_expected_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder).toArrow()
    assert_same_rows(result, run_sql(EXPECTED_SQL[name], folder))


def test_credential_findings_report_counts_and_digest(spark, folder):
    expected = []
    for doc_id, text in column(folder, "documents", "text").items():
        findings = expected_strong_findings(text, group=0)
        spans = ",".join("%s:%d:%d" % finding for finding in findings)
        kinds = [finding[0] for finding in findings]
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append((doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest()))
    result = queries.credential_findings(spark, folder).drop("spans").collect()
    assert sort_rows(result) == sort_rows(expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test values.
    rows = [(1, f"😀 Token = '{'ab12' * 6}' secret=short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.credential_findings(spark, str(tmp_path)).first()
    assert result.spans == "assign:2:35,hex:11:35"
    assert result.base_sha256 == hashlib.sha256(result.spans.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "answer", "truth"),
    [
        (queries.document_languages, "lang_pred", ("documents", "lang")),
        (queries.document_quality, "predicted", ("labels", "quality")),
    ],
)
def test_classifier_accuracy_on_held_out_documents(spark, folder, query, answer, truth):
    labels = column(folder, *truth)
    rows = query(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        column(folder, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row[answer] == labels[row.doc_id] for row in held_out_rows]) >= 0.95


def test_repeated_bytes_match_brute_force_sliding_window(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    seen_windows = set()
    expected = []
    for doc_id, text in sorted(column(data_dir, "documents", "text").items()):
        raw = text.encode()
        is_repeated = np.zeros(len(raw), bool)
        for start in range(len(raw) - 99):
            if raw[start : start + 100] in seen_windows:
                is_repeated[start : start + 100] = True
            seen_windows.add(raw[start : start + 100])
        retained_digest = hashlib.sha256(
            np.frombuffer(raw, np.uint8)[~is_repeated]
        ).hexdigest()
        num_spans = int(np.diff(is_repeated, prepend=False, append=False).sum()) // 2
        expected.append(
            (doc_id, len(raw), int(is_repeated.sum()), num_spans, retained_digest)
        )
    assert sort_rows(queries.repeated_bytes(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_leaked_test_items_match_substring_search(spark, folder):
    items = column(folder, "benchmark", "text")
    texts = column(folder, "documents", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert {
        row[:2] for row in queries.leaked_test_items(spark, folder).collect()
    } == expected


def test_archived_pages_preserve_payloads(spark, folder):
    payloads = {
        page_id: html.encode()
        for page_id, html in column(folder, "pages", "html").items()
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
        for page_id, payload in payloads.items()
    ]
    assert sort_rows(queries.archived_pages(spark, folder).collect()) == sort_rows(
        expected
    )


def test_packed_pieces_have_correct_token_ids_and_low_padding(spark, folder):
    texts = column(folder, "documents", "text")
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, folder).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.97 * 2048 * len(sequence_lengths)
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, folder):
    texts = column(folder, "documents", "text")
    labels = column(folder, "labels", "quality")
    items = list(column(folder, "benchmark", "text").values())
    candidate_ids = [
        doc_id for doc_id in labels if labels[doc_id] and len(texts[doc_id]) > 3000
    ]
    uncontaminated_id = next(
        doc_id
        for doc_id in candidate_ids
        if not any(item in texts[doc_id] for item in items)
    )
    clean_text = " ".join(reversed(texts[uncontaminated_id].split(" ")))
    distinct_text = " ".join(clean_text.split(" ")[::2])
    rows = [(doc_id, texts[doc_id]) for doc_id in labels]
    rows += [
        (-9, clean_text),
        (-9, clean_text),
        (-8, clean_text.replace(" ", " new ", 1)),
        (-7, None),
        (-6, ""),
    ]
    rows += [
        (-5, f"{' '.join(clean_text.split(' ')[1::2])} {items[0]}"),
        (None, f"{distinct_text} {FAKE_ACCESS_KEY}"),
    ]
    rows += [(-4, replace_random_words(clean_text, 0, 0).upper().replace(" ", "!! "))]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    stage_outputs = []
    for name, stage_fn in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = stage(stage_fn(spark, docs, folder), name)
        assert result.dtypes == docs.dtypes
        stage_outputs.append(
            result.filter("(doc_id < 0 OR doc_id IS NULL) AND text != ''").collect()
        )
        docs = result
    assert [sorted(row.doc_id or 0 for row in output) for output in stage_outputs] == [
        [-9, -9, -8, -5, 0],
        [-9, -5, 0],
        [-9, 0],
        [-9, 0],
    ]
    assert all(
        FAKE_ACCESS_KEY not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs[-1]
    )
    packed_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, folder)
    assert set(packed_df.select("doc_id").collect()) == set(
        docs.select("doc_id").collect()
    )


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for filename in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{folder}/{filename}").empty_table(), tmp_path / filename
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

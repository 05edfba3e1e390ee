"""End-to-end tests for the corpus jobs and pipeline."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import generate_text, table
from tests.llm.test_awkward_input import CONFLICTING_COLUMNS
from tillmark.llm import jobs
from tillmark.llm.tables import SCHEMAS, read_corpus_table
from tillmark.sources.scratch import materialize

SPAN_SCHEMA = "base_sha256 string, spans string"
LEADING_COLUMN_SCHEMAS = {
    jobs.group_near_duplicates: "doc_id long, fingerprint string, component_id long",
    jobs.rate_repetition: """doc_id long, n_words long, word_chars long, n_symbols long,
        n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean""",
    jobs.search_embeddings: "query_id long, rank int, vec_id long, score double",
    jobs.scan_for_secrets: f"doc_id long, n_assign long, n_access long, n_hex long, {SPAN_SCHEMA}",
    jobs.rate_toxicity: "doc_id long, held_out boolean, score double, predicted int",
    jobs.pack_documents: """doc_id long, piece int, start long, length long, ids_crc32 long,
        sequence_id long, offset long""",
    jobs.mix_documents: "doc_id long, size long, source_size long, target double, taken long",
    jobs.filter_urls: "page_id long, host string, path string, rule string, verdict string",
    jobs.scan_for_personal_data: f"""doc_id long, n_email long, n_ip long, n_card long,
        n_phone long, {SPAN_SCHEMA}""",
    jobs.rate_perplexity: "doc_id long, lang string, n_bytes long, perplexity double",
}


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_tables(**tables: list[tuple]) -> str:
        for name, rows in tables.items():
            table(spark, rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize("job", LEADING_COLUMN_SCHEMAS)
def test_job_returns_expected_schema_and_all_input_ids(spark, small_shop, job):
    input_df = {
        jobs.search_embeddings: read_corpus_table(
            spark, small_shop, "embeddings"
        ).where("vec_id % 20 = 0"),
        jobs.filter_urls: read_corpus_table(spark, small_shop, "pages"),
    }.get(job, read_corpus_table(spark, small_shop, "documents"))
    expected_schema = StructType.fromDDL(LEADING_COLUMN_SCHEMAS[job])

    result_df = job(spark, small_shop)

    assert (
        result_df.schema[: len(expected_schema)].simpleString()
        == expected_schema.simpleString()
    )
    assert {row[0] for row in result_df.collect()} == {
        row[0] for row in input_df.collect()
    }


def test_spans_are_serialized_and_hashed_in_documented_order(spark, folder_with):
    # The credential and addresses are synthetic test data.
    text = f"{'0' * 24} token=abcdef 10.0.0.1 jo@mail.test"
    data_dir = folder_with(documents=[(1, text)])

    [secrets_row] = jobs.scan_for_secrets(spark, data_dir).collect()
    [pii_row] = jobs.scan_for_personal_data(spark, data_dir).collect()

    for row, counts, spans in (
        (secrets_row, (1, 0, 1), "hex:0:24,assign:25:37"),
        (pii_row, (1, 1, 0, 0), "email:47:59,ip:38:46"),
    ):
        assert row == (1, *counts, sha256(spans.encode()).hexdigest(), spans)


def test_toxicity_precision_and_recall_on_holdout_set(spark, large_shop):
    labels_df = read_corpus_table(spark, large_shop, "labels")

    rows = jobs.rate_toxicity(spark, large_shop).join(labels_df, "doc_id").collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    true_positives = sum(row.toxic * row.predicted for row in rows if row.held_out)
    assert true_positives > 0.9 * sum(row.toxic for row in rows if row.held_out)
    assert true_positives > 0.9 * sum(row.predicted for row in rows if row.held_out)


def test_each_stage_processes_previous_stage_output(spark, folder_with):
    # The toxic words and the password are synthetic test data.
    def make_text(doc_id: int) -> str:
        return generate_text(doc_id, 50) + " zorblat snivvel dumquat" * (
            doc_id % 4 == 0
        )

    rows = [
        (n, make_text(n), "en", "rare" if n < 10 else "wide", 1) for n in range(120)
    ]
    rows += [(200, make_text(1).upper().replace("É", "é"), "en", "rare", 1), rows[2]]
    rows += [(201, None, None, None, None), (202, "", None, None, 0)]
    rows += [(203, f"password: hunter22 {generate_text(203, 1_000)}", "en", None, 1)]
    data_dir = folder_with(labels=[(n, 1, int(n % 4 == 0)) for n in range(100)])
    docs = table(spark, rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    input_columns, rows_by_stage = docs.columns, {}

    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
        assert name == "packing" or docs.columns == input_columns

    ids = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    non_toxic_ids = [n for n in range(120) if n % 4]
    assert ids["toxicity"] == sorted([*non_toxic_ids, 2, 200, 201, 202, 203])
    assert ids["near_duplicates"] == ids["secrets"] == [*non_toxic_ids, 201, 203]
    [redacted] = (row for row in rows_by_stage["secrets"] if row.doc_id == 203)
    assert redacted.text == f"[REDACTED] {generate_text(203, 1_000)}"
    assert redacted.n_chars == len(redacted.text)
    assert ids["mixing"][:21] == sorted(non_toxic_ids[:7] * 3) and not set(
        non_toxic_ids
    ) <= set(ids["mixing"])
    assert (
        sorted(row.doc_id for row in rows_by_stage["packing"] if row.piece == 0)
        == ids["mixing"]
    )


def test_empty_corpus_produces_no_sequences(spark, folder_with):
    assert (
        corpus_pipeline.run(spark, folder_with(documents=[], labels=[])).collect() == []
    )

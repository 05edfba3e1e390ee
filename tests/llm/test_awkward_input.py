"""Test that text operators handle nulls, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tillmark.llm import jobs
from tillmark.llm.kneser_ney import train_ngram_model
from tillmark.llm.mixing import plan_mix
from tillmark.llm.near_duplicates import near_duplicate_groups
from tillmark.llm.perplexity import evaluate_perplexity
from tillmark.llm.personal_data import find_personal_data, fit_tagger
from tillmark.llm.personal_examples import build_weakly_labelled_examples
from tillmark.llm.repetition import judge_repetition
from tillmark.llm.secret_scan import find_secrets
from tillmark.llm.tables import SCHEMAS
from tillmark.llm.toxicity import fit_toxicity, score_toxicity

CONFLICTING_COLUMNS = """block component_id copies count fingerprint fold found ids kept key length n_words
    offset packed piece row score signature size spans target token toxic weight""".split()
OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "repetition": judge_repetition,
    "secrets": find_secrets,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ),
    "packing": jobs.packing_manifest,
    "mixing": lambda docs: plan_mix(docs, jobs.SOURCE_WEIGHTS),
    "personal data": lambda docs: find_personal_data(
        docs, fit_tagger(build_weakly_labelled_examples(docs, 9, 30))
    ),
    "perplexity": lambda docs: evaluate_perplexity(docs, train_ngram_model(docs)),
}
EDGE_CASE_ROWS = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [
    (None, generate_text(0, 30), "en", "a", 1),
    *[(-(2**63), generate_text(1, 30), "en", "a", 1)] * 3,
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_every_row(spark, name, rows):
    docs = table(spark, rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )

    result_df = OPERATORS[name](docs)

    expected_ids = [row[0] for row in (set(rows) if name == "mixing" else rows)]
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )
    assert len(set(result_df.columns)) == len(result_df.columns)

"""Edge-case tests for every corpus operator: empty tables, null and duplicate rows, and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from steplens.llm.decontamination import find_leaks
from steplens.llm.language_id import fit_language_model, identify_languages
from steplens.llm.line_dedup import remove_repeated_lines
from steplens.llm.quality_classifier import fit_quality_model, score_quality
from steplens.llm.quality_rules import apply_quality_rules
from steplens.llm.queries import standard_mix
from steplens.llm.secret_scan import find_secrets, fit_secret_tagger
from steplens.llm.simhash_dedup import near_duplicate_groups
from steplens.llm.substring_dedup import remove_repeated_substrings
from steplens.llm.url_filter import build_url_index, classify_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, table

SCHEMA = "doc_id bigint, text string, lang string, source string, url string"
CONFLICTING_COLUMNS = (
    "id",
    "check",
    "_work0",
    "_WORK1",
    "_salt",
    "_share",
    "row",
    "key",
    "starts",
    "lines",
    "features",
    "quality",
    "draw",
    "a.b",
    "Size",
    "score",
    "fingerprint",
    "leaks",
    "secrets",
    "n_words",
    "kept",
    "host",
    "rule",
    "n_lines",
    "target",
)
URL_RULE_EXPRS = ("'block' AS verdict", "source AS host", "url AS path")

OPERATORS = {
    "secret scan": lambda docs: find_secrets(
        docs, fit_secret_tagger(docs, passages=20, steps=2)
    ),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "decontamination": lambda docs: find_leaks(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "line dedup": remove_repeated_lines,
    "classifier": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", F.lit(1)))
    ),
    "URL filter": lambda docs: classify_urls(
        docs, build_url_index(docs.selectExpr(*URL_RULE_EXPRS))
    ),
    "mixing": standard_mix,
    "SimHash": near_duplicate_groups,
    "rules": apply_quality_rules,
    "substring dedup": remove_repeated_substrings,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_and_all_null_tables(spark, name):
    assert OPERATORS[name](table(spark, SCHEMA, [])).collect() == []
    assert len(OPERATORS[name](table(spark, SCHEMA, [(None,) * 5] * 2)).collect()) == 2


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_duplicate_edge_case_rows_with_conflicting_columns(spark, name):
    texts = [*EDGE_CASE_TEXTS, "\n".join(f"Line {i} of some." for i in range(20))]
    rows = [(doc_id, text, "xx", text, text) for doc_id, text in enumerate(texts)] * 2
    docs = table(spark, SCHEMA, rows).withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )
    result = OPERATORS[name](docs)
    actual = sorted(result.collect(), key=lambda row: row.doc_id)

    assert len(actual) == len(rows) and actual[::2] == actual[1::2]
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if name != "SimHash":
        assert all(
            actual[0][column] == "mine"
            for column in CONFLICTING_COLUMNS[: CONFLICTING_COLUMNS.index("Size")]
        )
    if name in ("line dedup", "mixing"):
        assert "Python" not in get_executed_plan(result)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, name):
    # Deliberately malformed UTF-8: a valid word followed by a truncated multibyte sequence and an invalid byte.
    docs = table(spark, SCHEMA, [(1, None, "xx")]).withColumn(
        "text", F.expr("CAST(X'616220E282FF' AS STRING)")
    )
    assert len(OPERATORS[name](docs).collect()) == 1

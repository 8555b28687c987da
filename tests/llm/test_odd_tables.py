"""Test every operator and pipeline stage on empty tables and on malformed or edge-case rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, words_of
from tests.llm.plain import reference_simhash, reference_tokenize
from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.llm.corpus import deduplicate_by_id
from wardlake.llm.fingerprints import fingerprint_documents, near_groups
from wardlake.llm.jaccard_join import similar_groups
from wardlake.llm.language_id import fit_language_model, identify_languages
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.mixing import assign_cyclic_weights, plan_mix
from wardlake.llm.packing import pack_documents
from wardlake.llm.quality import judge_quality
from wardlake.llm.substring_dedup import remove_repeated_passages
from wardlake.llm.token_archive import read_archive, write_archive
from wardlake.llm.tokens import Vocabulary
from wardlake.llm.toxicity import fit_toxicity_model, score_toxicity
from wardlake.runtime.scratch import materialize, resolve_output_folder

CONFLICTING_COLUMNS = [
    "row",
    "id",
    "count",
    "words",
    "lines",
    "size",
    "copies",
    "kept",
    "given",
    "a.b c",
]
ONE = EDGE_CASE_TEXTS.index("one")
SHOUTED_ONE = EDGE_CASE_TEXTS.index("ONE")
BOOK = len(EDGE_CASE_TEXTS)
UNWRAPPED_BOOK = len(EDGE_CASE_TEXTS) + 1


def archived(docs):
    path = resolve_output_folder(docs.sparkSession, None)
    write_archive(docs, Vocabulary(docs.sparkSession), path)
    return read_archive(docs.sparkSession, path)


def toxicity(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return score_toxicity(docs, fit_toxicity_model(docs, labels))


PER_DOCUMENT_OPERATORS = {
    "lines": remove_repeated_lines,
    "quality": judge_quality,
    "jaccard": similar_groups,
    "mix": lambda docs: plan_mix(docs, assign_cyclic_weights(docs)),
    "passages": remove_repeated_passages,
    "fingerprints": lambda docs: near_groups(fingerprint_documents(docs)),
}
PER_ROW_OPERATORS = {
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "toxicity": toxicity,
    "packing": lambda docs: pack_documents(docs, Vocabulary(docs.sparkSession)).filter(
        "piece = 0"
    ),
    "archive": archived,
    "licenses": scan_licenses,
}
OPERATORS = PER_DOCUMENT_OPERATORS | PER_ROW_OPERATORS


def count_shingles(text):
    words = words_of(text.encode().lower().decode())
    return len({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()})


def build_expectations(encode):
    """Map each operator to a SQL expression on its output and an expected-value function of (doc_id, text)."""
    duplicate_to_original = {SHOUTED_ONE: ONE, UNWRAPPED_BOOK: BOOK}

    def count_words(text):
        return len(words_of(text))

    return {
        "lines": (
            "(coalesce(make_valid_utf8(text), ''), removed_lines)",
            lambda doc_id, text: ("", (0,)) if doc_id == SHOUTED_ONE else (text, ()),
        ),
        "quality": (
            "(n_words, base_failed)",
            lambda doc_id, text: (count_words(text), not BOOK <= doc_id < 99),
        ),
        "jaccard": (
            "(n_shingles, component_id)",
            lambda doc_id, text: (
                count_shingles(text),
                duplicate_to_original.get(doc_id, doc_id),
            ),
        ),
        "mix": (
            "(size, taken = least(copies, 3) * size)",
            lambda doc_id, text: (count_words(text), True),
        ),
        "passages": (
            "(n_words, n_removed)",
            lambda doc_id, text: (
                count_words(text),
                count_words(text) * (doc_id == UNWRAPPED_BOOK),
            ),
        ),
        "fingerprints": ("fingerprint", lambda doc_id, text: reference_simhash(text)),
        "languages": (
            "(nearest = 'und', score = 0)",
            lambda doc_id, text: (not any(map(str.isalpha, text)),) * 2,
        ),
        "toxicity": (
            f"if(doc_id < {ONE}, round(score, 2), int(score BETWEEN 0.019 AND 1))",
            lambda doc_id, text: (
                1 if reference_tokenize(text) or doc_id is None else 0.02
            ),
        ),
        "packing": ("length", lambda doc_id, text: (len(encode(text)) - 1) % 1024 + 1),
        "archive": ("n_tokens", lambda doc_id, text: len(encode(text))),
        "licenses": (
            "(n_words, labels, score)",
            lambda doc_id, text: (
                len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text)),
                (),
                0,
            ),
        ),
    }


@pytest.fixture(scope="module")
def odd_documents(spark):
    rng = random.Random(22)
    long_text = generate_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace("\n", " "),
        *(generate_text(rng, 9) for _ in range(5)),
    ]
    lang_source_pairs = [(None, None), ("aa", "web")]
    rows = [(n, text, *lang_source_pairs[n % 2], None) for n, text in enumerate(texts)]
    rows += [
        rows[-1],
        rows[0],
        (4, "another text", "bb", "web", 1),
        (None, "no id", None, None, 5),
    ]
    # The last text deliberately contains invalid UTF-8 bytes.
    invalid_utf8_df = spark.sql(
        "SELECT 99L, CAST(X'61FF2062C3' AS STRING), 'aa', 'web', 0L"
    )
    docs = table(spark, DOCUMENT_SCHEMA, [*rows, (None,) * 5]).union(invalid_utf8_df)
    return materialize(
        docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_document_or_row(odd_documents, ids_of, name):
    rows = to_tuples(
        odd_documents.selectExpr("doc_id", "coalesce(make_valid_utf8(text), '')")
    )
    if name in PER_DOCUMENT_OPERATORS:
        rows = dict(sorted(row for row in rows if row[0] is not None)).items()
    value_expr, expected_fn = build_expectations(ids_of)[name]
    result = materialize(OPERATORS[name](odd_documents))
    assert_rows_equal(
        result.selectExpr("doc_id", value_expr),
        [(n, expected_fn(n, text)) for n, text in rows],
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["empty", "only nulls"]
)
def test_operator_handles_empty_table_and_null_text(spark, name, rows):
    result = materialize(OPERATORS[name](table(spark, DOCUMENT_SCHEMA, rows)))
    assert_rows_equal(result.select("doc_id"), [row[:1] for row in rows])


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 0),
        (1, "b", 2),
        (1, "b", 1),
        (1, None, 0),
        (2, None, 0),
        (None, "c", 0),
    ]
    docs = table(spark, "doc_id BIGINT, text STRING, row INT", rows)
    assert_rows_equal(deduplicate_by_id(docs), [(1, "b", 1), (2, None, 0)])


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, odd_documents, name, step):
    result = materialize(step(spark, odd_documents, ""))
    assert result.dtypes == odd_documents.dtypes
    passthrough_df = result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct()
    assert_rows_equal(passthrough_df, [("mine",) * len(CONFLICTING_COLUMNS)])
    assert result.filter("doc_id IS NULL").isEmpty()


def test_final_stage_packs_all_tokens_of_every_row(spark, odd_documents, ids_of):
    pieces = materialize(corpus_pipeline.pack_sequences(spark, odd_documents, ""))
    expected = Counter()
    for doc_id, text in to_tuples(
        odd_documents.selectExpr("doc_id", "make_valid_utf8(text)")
    ):
        expected[doc_id] += len(ids_of(text))
    assert_rows_equal(pieces.groupBy("doc_id").sum("length"), expected.items())
    assert pieces.filter("offset + length > 1024").isEmpty()


def test_pipeline_returns_empty_output_for_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Test the corpus pipeline on injected cases for each stage. The toxic examples are synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from linkloom.llm.queries import TABLE_SCHEMAS
from linkloom.llm.tables import keep
from linkloom.sources.readers import table_path
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tests.samples import write_rows

FOOTER = "All rights are reserved."
ITEM = generate_text(-1000, 30)
CLEAN_ROWS = [(n, generate_text(n, 60)) for n in range(100, 160)] + [
    (160, f"{generate_text(160, 60)}\n{FOOTER}")
]
TOXIC_ROWS = [(n, f"{generate_text(n, 60)} blockheads") for n in range(200, 230)]
FOOTER_ROW = (300, f"{generate_text(300, 60)}\n{FOOTER.upper()}")
EXACT_DUPLICATE_ROW = (301, CLEAN_ROWS[0][1])
NEAR_DUPLICATE_ROW = (
    302,
    CLEAN_ROWS[1][1].replace(" ", "\n", 30).replace("\n", " ", 29) + " more",
)
CONTAMINATED_ROW = (303, f"{generate_text(303, 60)} {ITEM}")
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    FOOTER_ROW,
    EXACT_DUPLICATE_ROW,
    NEAR_DUPLICATE_ROW,
    CONTAMINATED_ROW,
    *EDGE_CASE_ROWS,
]
DOCUMENTS = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in ROWS]


def write_tables(data_dir, **rows_by_table) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(data_dir, name), rows_by_table.get(name, []), schema)
    return str(data_dir)


@pytest.fixture
def planted(tmp_path) -> str:
    labels = [
        (doc_id, 1, int(doc_id >= 200)) for doc_id, _ in CLEAN_ROWS[5:] + TOXIC_ROWS[5:]
    ]
    return write_tables(
        tmp_path, documents=DOCUMENTS, labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted):
    docs_df = create_literal_df(
        spark, DOCUMENTS, TABLE_SCHEMAS["documents"]
    ).selectExpr("*", *(f"0 AS `{name}`" for name in CONFLICTING_COLUMNS))
    dropped_ids_by_stage = [
        {doc_id for doc_id, _ in TOXIC_ROWS},
        {EXACT_DUPLICATE_ROW[0]},
        {2, NEAR_DUPLICATE_ROW[0]},
        {CONTAMINATED_ROW[0]},
    ]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df = keep(stage(spark, docs_df, planted)).frame
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.where("n_chars != length(text)").isEmpty()
        )
        assert {
            doc_id
            for (doc_id,) in to_sorted_rows(
                docs_df.select("doc_id").subtract(filtered_df.select("doc_id"))
            )
        } == dropped_ids
        docs_df = filtered_df


def test_pipeline_tokenizes_remaining_documents(spark, planted):
    remaining_rows = [
        *CLEAN_ROWS,
        (300, generate_text(300, 60)),
        *set(EDGE_CASE_ROWS) - {(2, "")},
    ]
    expected = [
        (doc_id, bool(text), sha256((text or "").encode()).hexdigest())
        for doc_id, text in remaining_rows
    ]
    tokens_df = corpus_pipeline.run(spark, planted)
    assert_same_rows(
        tokens_df.selectExpr("doc_id", "n_tokens > 0", "decoded_sha256"), expected
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()

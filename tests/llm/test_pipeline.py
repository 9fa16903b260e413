"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from hostlens.llm.tables import SCHEMAS, store
from hostlens.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text

LEAKED_TEXT = generate_text(5_000, 30)
CLEAN_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 100 + doc_id),
        "ka",
        ("books", "news", "web")[doc_id % 3],
    )
    for doc_id in range(120)
]
FOREIGN_LANGUAGE_DOC = (200, generate_text(200, 80, "жа"), None, "web")
DUPLICATE_DOCS = [
    (201, CLEAN_DOCS[0][1], "ka", "web"),
    (202, f"{CLEAN_DOCS[1][1]} Kami.", "ka", "web"),
]
CONTAMINATED_DOC = (203, f"{generate_text(203, 90)} {LEAKED_TEXT}", "ka", "web")


@pytest.fixture
def data_dir(spark, tmp_path):
    create_small_table(spark, [(1, LEAKED_TEXT)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_outputs_expected_rows_with_edge_cases_and_column_name_collisions(
    spark, data_dir
):
    input_rows = [
        *CLEAN_DOCS,
        FOREIGN_LANGUAGE_DOC,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        *(row for row in EDGE_CASE_ROWS if row[0] != 908),
    ]
    df = add_extra_columns(
        documents(spark, input_rows), "rejected", "keeper", "contaminated", "epoch"
    )
    columns = df.columns
    id_counts_by_stage = [Counter(row[0] for row in input_rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = store(stage(spark, df, data_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in df.select("doc_id").collect())
        )

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        id_counts_by_stage
    )
    assert raw - language_filtered == Counter([200, 901, 902, 903, None])
    assert language_filtered - deduplicated == Counter([201, 202, 909])
    assert deduplicated - decontaminated == Counter([203])
    assert mixed.total() > decontaminated.total() and all(
        count <= 2 * decontaminated[doc_id] for doc_id, count in mixed.items()
    )
    assert (
        sharded == mixed
        and df.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_corpus_produces_no_shards(spark, data_dir):
    create_small_table(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert (result.count(), result.columns[-2:]) == (0, ["shard", "slot"])

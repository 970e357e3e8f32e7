import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    sha256,
)

BENCHMARK_ITEM = generate_text("item", 30)


def write_tables(spark, data_dir, rows):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        f"{data_dir}/benchmark.parquet",
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    footer = "\nhome page\nabout us\nwrite to us"
    original = generate_text("original", 300)
    rows = [
        *make_edge_case_documents(),
        *((n, generate_text(n, 80) + footer) for n in range(30)),
        # Synthetic low-quality document.
        (30, " | ".join(generate_text(30, 80).split())),
        (31, original),
        (32, replace_random_words(original, 1, 2)),
        (33, f"{generate_text(33, 60)} {BENCHMARK_ITEM}"),
    ]
    dropped_ids_by_stage = [
        [None, None, 901, 902, 903, 904, -(2**63), 2**63 - 2, 30],
        [None],
        [907, 32],
        [33],
        [],
    ]
    docs_df = write_tables(spark, tmp_path, rows)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert to_multiset(input_df.select("doc_id")) == to_multiset(
            docs_df.select("doc_id")
        ) + to_multiset(zip(dropped_ids)), name
        if name != "byte_bpe":
            assert (
                docs_df.schema == input_df.schema
                and docs_df.filter("n_chars != length(text)").isEmpty()
            )

    decoded_hashes = dict(docs_df.select("doc_id", "decoded_sha256").collect())
    assert (decoded_hashes[0], decoded_hashes[1]) == (
        sha256(generate_text(0, 80) + footer),
        sha256(generate_text(1, 80)),
    )


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("line_dedup", [None]),
        ("jaccard_join", [None, None, 906, 907]),
        ("decontamination", []),
        ("byte_bpe", []),
    ],
)
def test_downstream_stages_handle_edge_cases_in_isolation(spark, tmp_path, name, lost):
    docs_df = write_tables(spark, tmp_path, make_edge_case_documents())
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert to_multiset(row.doc_id for row in output_rows) + to_multiset(
        lost
    ) == to_multiset(doc_id for doc_id, _ in make_edge_case_documents())


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result_df.isEmpty()
    )

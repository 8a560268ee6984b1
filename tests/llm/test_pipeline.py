from collections import Counter

from pyspark.sql.functions import col, length

import corpus_pipeline
from statloom.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    random_text,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_line_dedup import reference_report
from tests.llm.test_simhash import reference_components


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    source_df = read_table(spark, small_dir, "documents")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stage_dfs)
    assert stage_dfs[-1].where(length("text") != col("n_chars")).isEmpty()

    filtered, line_deduped, doc_deduped, decontaminated = (
        sorted(row_multiset(stage_df, "doc_id", "text")) for stage_df in stage_dfs
    )
    benchmark_items = read_table(spark, small_dir, "benchmark").collect()
    assert (
        set(filtered) < set(row_multiset(source_df, "doc_id", "text"))
        and len(filtered) > 150
    )
    assert (
        line_deduped
        == [(doc_id, text) for doc_id, _, _, text in reference_report(filtered)]
        != filtered
    )
    assert (
        doc_deduped
        == [
            row
            for row, component in zip(line_deduped, reference_components(line_deduped))
            if component[2] == row[0]
        ]
        != line_deduped
    )
    assert (
        decontaminated
        == [
            row
            for row, contamination in zip(
                doc_deduped, brute_force_contamination(doc_deduped, benchmark_items)
            )
            if not contamination[4]
        ]
        != doc_deduped
    )
    assert row_multiset(packed_df.where("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in decontaminated
    )


def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, small_dir, tmp_path
):
    # The insult is synthetic test data.
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "You worthless idiot"),
            (2, benchmark_text),
            (3, random_text(99, 3)),
            (4, random_text(99, 3)),
        ],
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, small_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    # Line deduplication empties document 4 (a copy of 3), which then becomes the representative of all texts with no words.
    expected_ids = [3, 4, *range(9004, 9013), 9012, -5, None]
    assert row_multiset(docs_df.where("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )

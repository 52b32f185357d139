from collections import Counter

import pytest

import corpus_pipeline
from matchloom.llm import jobs, jobs_sql
from matchloom.llm.tables import SCHEMAS, read_corpus
from matchloom.scratch import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.llm.corpus import ascii_lower, create_df, generate_edge_case_corpus
from tests.llm.test_jaccard import compute_brute_force_groups

REFERENCE_QUERIES = {
    "url_verdicts": jobs_sql.URL_VERDICTS,
    "repeated_passages": jobs_sql.REPEATED_PASSAGES,
    "similar_documents": jobs_sql.SIMILAR_DOCUMENTS,
    "similar_embeddings": jobs_sql.SIMILAR_EMBEDDINGS,
    "equal_documents": jobs_sql.EQUAL_DOCUMENTS,
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, sample, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(
            getattr(jobs, name)(spark, sample), REFERENCE_QUERIES[name], sample
        )
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample):
    stage_dfs = [
        read_corpus(spark, sample, "documents").replace(
            ["src1", "src2", "src3", "src4", "src5"], "src0"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_tuples(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    assert_rows_equal(
        exact_deduped,
        list({ascii_lower(row[1]): row for row in sorted(filtered)}.values()),
    )
    assert {row[0] for row in near_deduped} == {
        row[2] for row in compute_brute_force_groups(exact_deduped, 5, 80)
    }
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    assert_rows_equal(
        stage_dfs[-1].select("doc_id", "lossless"),
        [(doc_id, True) for doc_id, _ in mixed],
    )


def test_pipeline_handles_edge_cases_and_duplicate_rows(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in generate_edge_case_corpus(3)
    ]
    create_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, [], SCHEMAS["labels"]).write.parquet(f"{tmp_path}/labels.parquet")
    result = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "lossless", "n_tokens")
        .collect()
    )
    assert 50 < len({row.doc_id for row in result}) < len(rows) / 3
    assert all(row.lossless and row.n_tokens for row in result)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("is_empty", [True, False])
def test_stage_handles_nulls_column_collisions_and_empty_input(
    spark, sample, side_by_side, name, is_empty
):
    rows = [
        (None, None),
        (2001, None),
        (2002, ""),
        (2003, "Of the."),
        (2003, "Of the."),
    ]
    expected_ids_by_stage = {
        "quality_classifier": [None, 2003, 2003],
        "exact_dedup": [None, 2002, 2003],
        "source_mixing": [2003, 2003],
    }

    def check_stage(name, is_empty):
        docs_df = create_df(
            spark,
            [] if is_empty else [(*row, None, None, None) for row in rows],
            SCHEMAS["documents"],
        )
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample)
        assert set(docs_df.columns) - set(result_df.columns) <= {"text"}
        expected = (
            []
            if is_empty
            else expected_ids_by_stage.get(name, [doc_id for doc_id, _ in rows])
        )
        assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)

    side_by_side(check_stage)

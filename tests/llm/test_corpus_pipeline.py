"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from factorsieve.folders import materialise
from factorsieve.session import create_local_df
from tests.llm.corpora import (
    assert_columns_preserved,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)

CLEAN_DOCS = [
    (doc_id, generate_text(120, doc_id), ("books", "news", None)[doc_id % 3])
    for doc_id in range(90)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(100, doc_id)} you dimwit", "news")
    for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[1][1], "books"),
    (201, replace_random_words(CLEAN_DOCS[2][1], 1, 0), "news"),
    CLEAN_DOCS[3],
]
CONTAMINATED_DOCS = [
    (
        300,
        f"{generate_text(50, 300)} {generate_text(12, 999)} {generate_text(50, 301)}",
        "books",
    )
]
EDGE_CASE_DOCS = [
    (400, None, "news"),
    (401, "", None),
    (None, generate_text(30, 402), "news"),
    (403, generate_text(400_000, 403, 50), "long"),
]


def count_ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    corpus_df = create_local_df(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS,
        "doc_id long, text string, source string",
    )
    with_colliding_columns(corpus_df).write.parquet(f"{path}/documents.parquet")
    labels = [(row[0], 0) for row in CLEAN_DOCS[:60]] + [
        (row[0], 1) for row in TOXIC_DOCS[:12]
    ]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_df(
        spark, [(1, generate_text(30, 999))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_expected_docs_and_run_chains_stages(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, id_counts[name] = result_df, count_ids(result_df.collect())
    assert id_counts["toxicity"] == count_ids(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert id_counts["near_dedup"] == count_ids(
        CLEAN_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert id_counts["decontamination"] == count_ids(CLEAN_DOCS + EDGE_CASE_DOCS)
    # The long document dominates the word count, so every other source is upsampled to two epochs.
    assert id_counts["mixing"] == count_ids(CLEAN_DOCS * 2) + Counter({None: 2, 403: 1})

    sharded_df = corpus_pipeline.run(spark, folder)
    assert count_ids(sharded_df.collect()) == id_counts["mixing"]
    assert (
        sharded_df.select("shard", "slot").distinct().count()
        == id_counts["mixing"].total()
    )
    assert_columns_preserved(sharded_df, "source", "size", "shard", "slot")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0"),
            folder,
        ).collect()
        == []
    )

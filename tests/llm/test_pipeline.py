"""End-to-end tests checking that each corpus pipeline stage passes its output to the next."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playerpulse.llm.queries import read_corpus_table
from playerpulse.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    split,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_dicts, collect_sorted_tuples

EXACT_COPY, NEAR_COPY, JUNK, NO_LETTERS, NO_MAIN_LANGUAGE = range(10_000, 10_005)


@pytest.fixture(scope="module")
def tables(spark):
    """Return the input, with injected duplicates, low-quality text and edge cases, followed by each stage's output."""
    data_dir = get_data_dir("sf0.01")
    corpus_df = read_corpus_table(spark, data_dir)
    high_quality_df = corpus_df.join(
        read_corpus_table(spark, data_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    text_by_language = {
        row["lang"]: row["text"]
        for row in collect_sorted_by_key(high_quality_df.filter("n_chars > 3000"))
    }
    text = text_by_language["en"]
    multilingual_text = " ".join(sample[:1_000] for sample in text_by_language.values())
    numeric_text = " ".join(map(str, random.Random(0).sample(range(10**5), 200)))
    injected_texts = [
        text,
        f"{text} with an ending",
        text.replace(" ", "### "),
        numeric_text,
        multilingual_text,
        *EDGE_CASE_TEXTS,
        "la",
        "la",
    ]
    ids = [*range(EXACT_COPY, EXACT_COPY + len(injected_texts) - 2), None, None]
    stage_dfs = [
        stage(
            add_conflicting_columns(
                corpus_df.union(documents(spark, injected_texts, doc_id=ids)),
                "score",
                "kept",
                "token_ids",
            )
        )
    ]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(run_stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def ids_of(table) -> set[int | None]:
    return {doc_id for (doc_id,) in collect_sorted_tuples(table, "doc_id")}


def test_filters_drop_injected_rows_and_preserve_schema(tables):
    input_ids, quality_ids, language_ids, deduplicated_ids, mixed_ids, _ = map(
        ids_of, tables
    )
    assert input_ids > quality_ids > language_ids > deduplicated_ids >= mixed_ids
    assert JUNK not in quality_ids and NO_LETTERS not in language_ids
    assert NO_MAIN_LANGUAGE in quality_ids - language_ids
    assert {EXACT_COPY, NEAR_COPY} <= language_ids - deduplicated_ids
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])


def test_filters_keep_clean_documents(spark, tables):
    labels_df = read_corpus_table(spark, get_data_dir("sf0.01"), "labels")
    good_ids = ids_of(labels_df.filter("quality = 1"))
    bad_ids = ids_of(labels_df.filter("quality = 0"))
    retained_ids = ids_of(tables[2])
    assert len(good_ids & retained_ids) >= 0.98 * len(good_ids) and len(
        bad_ids & retained_ids
    ) <= 0.05 * len(bad_ids)


def test_mix_meets_word_budget_and_is_fully_tokenized(tables):
    n_deduplicated_words, n_mixed_words = (
        sum(len(split(row["text"])) for row in collect_dicts(table))
        for table in tables[3:5]
    )
    assert n_mixed_words == pytest.approx(1.5 * n_deduplicated_words, abs=11)
    assert collect_sorted_tuples(tables[5], "doc_id") == collect_sorted_tuples(
        tables[4], "doc_id"
    )
    assert (
        tables[5]
        .filter((F.col("n_tokens") == 0) | (F.col("n_tokens") != F.size("token_ids")))
        .isEmpty()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id BIGINT, quality INT", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Test the jobs and the pipeline on a small dataset with injected test cases."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from starmart.llm import jobs
from starmart.workspace import materialize
from tests.llm.support import TextGenerator, make_documents_with_ids
from tests.support import bag, table

TEXT_GENERATOR = TextGenerator(11)
BENCHMARK_ITEM = TEXT_GENERATOR.text(30)
CLEAN_TEXTS = [TEXT_GENERATOR.text(150 + n) for n in range(60)]
# The low-quality texts and the email address are synthetic test data.
LOW_QUALITY_TEXTS = [
    TEXT_GENERATOR.text(150).upper().replace(" ", "!! ") for _ in range(15)
]
COPY, NEAR_COPY, LEAK, PRIVATE = range(75, 79)
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    TEXT_GENERATOR.edited(CLEAN_TEXTS[1], 1),
    f"{TEXT_GENERATOR.text(150)} {BENCHMARK_ITEM}",
]
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    *INJECTED_TEXTS,
    f"é a@b.co {TEXT_GENERATOR.text(170)}",
]


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def write_test_tables(spark, data_dir, held_out_truthful: bool) -> str:
    """Write the input tables, optionally corrupting the labels and languages of held-out rows."""
    corrupted_ids = [
        n for n in range(len(TEXTS)) if assign_fold(n) == 0 and not held_out_truthful
    ]
    flags = [
        (n, (text in LOW_QUALITY_TEXTS) != (n in corrupted_ids))
        for n, text in enumerate(TEXTS)
    ]
    tables = {
        "documents": make_documents_with_ids(spark, enumerate(TEXTS)).selectExpr(
            "*",
            f"if(doc_id IN ({', '.join(map(str, [-1, *corrupted_ids]))}), 'xx', 'en') AS lang",
            "bigint(length(text)) AS n_chars",
        ),
        "labels": table(
            spark,
            "doc_id BIGINT, quality INT, toxic INT",
            ((n, 1 - x, int(x)) for n, x in flags),
        ),
        "benchmark": table(spark, "item_id BIGINT, text STRING", [(5, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_test_tables(
        spark, tmp_path_factory.mktemp("corpus"), held_out_truthful=True
    )


def test_each_stage_affects_only_its_target_rows(spark, folder):
    docs_df = jobs.read_table(spark, folder, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, folder))
        )
    *filtered_dfs, masked_df, pieces_df = results

    expected = dict(enumerate(TEXTS))
    for df, dropped_ids in zip(
        filtered_dfs, (range(60, 75), (COPY, NEAR_COPY), (LEAK,)), strict=True
    ):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert df.dtypes == docs_df.dtypes
        assert bag(df.select("doc_id", "text")) == bag(expected.items())
    expected[PRIVATE] = expected[PRIVATE].replace("a@b.co", "[EMAIL]")
    assert masked_df.dtypes == docs_df.dtypes
    assert bag(masked_df.select("text", "n_chars")) == bag(
        (x, len(x)) for x in expected.values()
    )
    assert bag(pieces_df.where("start = 0").select("doc_id")) == bag(zip(expected))


@pytest.mark.parametrize("rows", [[], [(None, None), (1, None), (1, None), (2, "")]])
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, rows):
    make_documents_with_ids(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id BIGINT, quality INT", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id BIGINT, text STRING", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert bag(pieces_df.select("doc_id", "length")) == bag(
        (doc_id, 1) for doc_id, _ in rows[:2]
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    corrupted_dir = write_test_tables(spark, tmp_path, held_out_truthful=False)
    for job in (jobs.quality_scores, jobs.toxicity_scores, jobs.document_languages):
        rows = job(spark, folder).collect()
        assert bag(row[:2] for row in rows) == bag(
            (n, assign_fold(n) == 0) for n in range(len(TEXTS))
        )
        assert bag(job(spark, corrupted_dir)) == bag(rows)


def test_language_model_counts_only_training_tokens(spark, folder):
    rows = jobs.language_model_scores(spark, folder).collect()
    train_tokens = sum(
        len(text.split()) + 1 for n, text in enumerate(TEXTS) if assign_fold(n) != 1
    )
    assert bag((row.doc_id, row.held_out, row.train_tokens) for row in rows) == bag(
        (n, assign_fold(n) == 1, train_tokens) for n in range(len(TEXTS))
    )


def test_personal_data_reports_span_offsets(spark, folder):
    pii_df = jobs.personal_data(spark, folder).where(f"doc_id IN (0, {PRIVATE})")
    assert bag(pii_df) == bag(
        (
            doc_id,
            len(spans[:1]),
            0,
            0,
            0,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in ((0, ""), (PRIVATE, "email:2:8"))
    )

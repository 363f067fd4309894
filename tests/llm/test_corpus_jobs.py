"""End-to-end tests for the corpus jobs and the pipeline that chains them. The toxic words are made up for the tests."""

import pytest

import corpus_pipeline
from airstar.llm.byte_pairs import tokenize_documents
from airstar.llm.decontamination import find_contamination
from airstar.llm.language import identify_languages
from airstar.llm.line_dedup import deduplicate_lines
from airstar.llm.quality import judge_quality
from airstar.llm.secret_scan import scan_secrets
from airstar.llm.sharding import shard_documents
from airstar.llm.simhash import group_near_duplicates
from airstar.llm.toxicity import score_toxicity
from airstar.runtime import map_concurrently
from tests.compare import assert_same_rows, normalized_rows, run_spec
from tests.llm.documents import (
    COLLIDING_COLUMNS,
    make_edge_case_documents,
    documents,
    prose,
    sha256,
)
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

JOBS = [
    score_toxicity,
    identify_languages,
    scan_secrets,
    shard_documents,
    deduplicate_lines,
    group_near_duplicates,
    judge_quality,
    find_contamination,
    tokenize_documents,
    corpus_pipeline.run,
]


def write_corpus(spark, folder, texts=(), labels=(), benchmark_items=()):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", list(enumerate(labels))).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(
        spark, "item_id bigint, text string", list(enumerate(benchmark_items))
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("job", [deduplicate_lines, find_contamination])
def test_job_matches_sql_spec(spark, sample_dir, job):
    actual = job(spark, sample_dir).toArrow()
    expected = run_spec(sample_dir, job.__name__)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def run_jobs(spark, jobs, data_dir):
    """Run the jobs concurrently, since query planning dominates the runtime on data this small."""
    return map_concurrently(
        spark, jobs, lambda job: normalized_rows(job(spark, data_dir))
    )


def test_empty_corpus_returns_empty_results(spark, empty_corpus):
    assert run_jobs(spark, JOBS, empty_corpus) == dict.fromkeys(JOBS, [])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_all_columns_of_edge_case_documents(spark, empty_corpus, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, empty_corpus)
    assert result.dtypes == docs.dtypes
    assert result.select(*COLLIDING_COLUMNS).distinct().collect() == [
        tuple(COLLIDING_COLUMNS)
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "\nthis footer is on several pages"
    benchmark_item = prose(900, 30)
    texts = [prose(n, 60) + " snotwurzler grumptwerpy" * (n % 2) for n in range(100)]
    texts[0] += "\nonly one of three pages with this line is clean"
    texts[1], texts[3] = (
        text + "\nonly one of three pages with this line is clean"
        for text in (texts[1], texts[3])
    )
    expected = {n: texts[n] for n in range(0, 100, 2)} | {
        100: prose(100),
        102: prose(102) + footer,
    }
    texts += [
        prose(100) + footer,
        prose(100) + footer * 30,
        prose(102) + footer,
        f"{prose(103)} {benchmark_item}",
    ]

    result = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, texts, [n % 2 for n in range(100)], [benchmark_item]
        ),
    )
    assert_same_rows(
        result.select("doc_id", "decoded_sha256"),
        [(n, sha256(text)) for n, text in expected.items()],
    )


def test_toxicity_model_trains_on_labelled_documents(spark, tmp_path):
    texts = [prose(n, 60) + " snotwurzler grumptwerpy" * (n % 2) for n in range(100)]
    data_dir = write_corpus(spark, tmp_path, texts, [n % 2 for n in range(100)])
    unlabelled = documents(
        spark, {500: prose(500, 60), 501: prose(501, 60) + " snotwurzler grumptwerpy"}
    )
    assert_same_rows(
        corpus_pipeline.drop_toxic(spark, unlabelled, data_dir).select("doc_id"),
        [(500,)],
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, empty_corpus, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, ["a", "b", "c"])
    output_dir = f"{tmp_path}/results"

    def run_with_filters(*predicates):
        stages = [
            (
                f"stage_{n}",
                lambda _, docs, __, predicate=predicate: docs.filter(predicate),
            )
            for n, predicate in enumerate(predicates)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_in(spark, data_dir, output_dir)

    failing_predicate = "if(doc_id = 2, raise_error('stopped'), true)"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters("doc_id > 0", failing_predicate)
    assert_same_rows(
        run_with_filters(failing_predicate, "doc_id < 2").select("text"), [("b",)]
    )
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_in(spark, empty_corpus, output_dir)

"""Detect benchmark contamination in a training corpus by searching its positional index for every benchmark n-gram."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    md5,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from airstar.llm.corpus import join_by_doc_id, read_documents, read_table
from airstar.llm.phrase_index import PhraseIndex, extract_terms
from airstar.operators.joins import join_lookup
from airstar.runtime import materialize_as_table, scratch_folder

_DOCUMENT_KEY_COLUMNS = ["segment", "ordinal"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has benchmark n-gram matches that cover at least ``min_percent`` of its words.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A match
    may contain up to ``slop`` intervening words, which also count as covered.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 0


def compute_benchmark_overlap(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated`` per indexed row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items without words match nothing. Items with a null id
    count toward ``n_hit`` but are omitted from ``item_ids``. Documents without words are never contaminated.
    """
    ngrams = materialize_as_table(_build_ngram_windows(benchmark, rule.window_words))
    matches = index.search(ngrams, rule.slop)

    preceding_rows = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        lit(0), col("end") - greatest("start", F.max("end").over(preceding_rows))
    )
    hit_counts = (
        matches.withColumn("words", newly_covered)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("words").alias("n_hit"))
    )

    matched_phrases = matches.select(
        *_DOCUMENT_KEY_COLUMNS,
        "phrase_id",
        xxhash64(*_DOCUMENT_KEY_COLUMNS).alias("spread"),
    ).distinct()
    matched_items = join_lookup(
        matched_phrases,
        ngrams.select("phrase_id", "item_id"),
        ["phrase_id"],
        by="spread",
    )
    items_per_doc = matched_items.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(
            hit_counts.join(items_per_doc, _DOCUMENT_KEY_COLUMNS),
            _DOCUMENT_KEY_COLUMNS,
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {rule.min_percent} * n_words"),
        )
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated documents. Rows that share a ``doc_id``, including null, are kept or dropped together."""
    contaminated = _compute_overlap_with_temp_index(docs, benchmark, rule).filter(
        "contaminated"
    )
    return join_by_doc_id(docs, contaminated.select("doc_id").distinct(), "left_anti")


def _compute_overlap_with_temp_index(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Run ``compute_benchmark_overlap`` on a temporary index, discarded because it is about as large as the corpus."""
    with scratch_folder(docs.sparkSession) as path:
        return materialize_as_table(
            compute_benchmark_overlap(PhraseIndex.build(docs, path), benchmark, rule)
        )


def _build_ngram_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        extract_terms("text").alias("terms"),
    )
    start_positions = sequence(lit(1), greatest(lit(1), size("terms") - ngram_size + 1))
    phrases = transform(
        start_positions,
        lambda start: array_join(F.slice("terms", start, ngram_size), " "),
    )
    ngrams = items.select("item_id", explode(phrases).alias("phrase")).distinct()
    return ngrams.withColumn("phrase_id", unhex(md5("phrase")))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and summarize the matched items."""
    return _compute_overlap_with_temp_index(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

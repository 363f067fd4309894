"""Pipeline that turns raw documents into tokenized training data.

Each stage takes a session, the previous stage's output, and the data directory, which provides the ``benchmark`` table
and the ``labels`` for its ``documents``. All stages but the last preserve their input columns. Null text is treated as
empty, other columns may have any name and content, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airstar.llm import byte_pairs, decontamination, line_dedup, simhash, toxicity
from airstar.llm.corpus import read_documents, read_table
from airstar.runtime import run_folder
from airstar.sources.filesystem import FileSystem

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop each row whose own text is classified as toxic by a model trained on ``data_dir``'s labelled documents."""
    return toxicity.remove_toxic_documents(
        docs, toxicity.fit_on_training_folds(read_documents(spark, data_dir), data_dir)
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by at least three documents, keeping them only in the one with the highest id.

    No rows are dropped, and ``n_chars`` is recomputed if present.
    """
    cleaned = line_dedup.remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per connected component of SimHash fingerprints within Hamming distance 3."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop all rows of documents that have at least 5% of their words covered by benchmark 13-grams."""
    return decontamination.remove_contaminated_documents(
        docs, read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, with digests of the token ids and of the decoded bytes."""
    # Each worker also runs a database, which leaves less memory for text. An existing session setting takes precedence.
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m"))
    return byte_pairs.tokenize_with_digests(docs, byte_pairs.Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, checkpointing each stage's output to the shared directory."""
    return run_in(spark, data_dir, run_folder(spark, "corpus"))


def run_in(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but write stage outputs under ``folder``. Rerunning after an interruption skips completed stages.

    Each output is committed atomically. ``folder`` is tied to one data directory, which must not change between runs.
    """
    docs = read_documents(spark, data_dir)
    fs = FileSystem(spark, folder)
    marker_path = f"{folder}/source.txt"
    source = FileSystem(spark, str(data_dir)).qualified(str(data_dir))
    if (recorded_source := fs.read_note(marker_path)) is None:
        fs.write_note(marker_path, source)
    elif recorded_source != source:
        raise ValueError(
            f"{folder} holds results for {recorded_source}, not for {source}."
        )
    for name, stage in STAGES:
        if not fs.exists(output_path := f"{folder}/{name}"):
            staging_path = fs.draft(folder)
            stage(spark, docs, data_dir).write.parquet(staging_path)
            fs.publish(staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs

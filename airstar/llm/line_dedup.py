"""Cross-document line deduplication, using an incremental index that supports upserts and deletes.

A line's key is a 128-bit digest of the line after trimming ASCII whitespace and lower-casing A to Z.
The index has three tables: key-to-document references, exact reference counts per key, and sharded cuckoo filters of
the keys that are currently repeated. A key is added to its filter when its count reaches the threshold and removed when
the count drops below it. Cleaning probes the filters first, so only a few lines are joined with the exact counts.
The index is resharded when the repeated keys exceed its capacity, so each task's filter stays small at any corpus size.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airstar.llm.blocks import (
    to_struct_array,
    broadcast,
    iter_text_slices,
    to_utf8_bytes,
    with_struct_fields,
)
from airstar.llm.corpus import (
    select_id_and_text,
    join_by_doc_id,
    read_documents,
    unique_column_name,
)
from airstar.llm.cuckoo import CuckooFilter, ShardedCuckooFilter, FilterFullError
from airstar.operators.columns import create_empty_df
from airstar.operators.joins import MAX_BROADCAST_BYTES, join_lookup, measure_bytes
from airstar.runtime import materialize_as_table, scratch_folder
from airstar.sources.filesystem import FileSystem

_KEY_BYTES = 16
_MAX_KEYS_PER_SHARD = 1_000_000
_MAX_PROBES_PER_TASK = 1_000_000
_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint, held boolean, version int",
    "counts": "key binary, documents bigint, keeper bigint, repeated boolean, was_repeated boolean, version int",
    "filters": "shard int, slots binary, version int",
}
_KEYS_SCHEMA = "key binary, doc_id bigint"
_FILTERS_SCHEMA = "shard int, slots binary"
_CLEANED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
_IS_ACTIVE_SQL = "max(if(held, version, NULL)) = max(version)"


@dataclass(frozen=True)
class LineDedupConfig:
    """Normalized lines of at least ``min_length`` code points count as repeated once in ``min_documents`` documents.

    ``shards`` is the initial number of filter shards. Only tables with one row per shard are broadcast without a
    size check.
    """

    min_length: int = 20
    min_documents: int = 3
    shards: int = 512

    def key_of(self, line: bytes) -> bytes | None:
        normalized = line.strip().lower()
        if len(normalized.decode()) < self.min_length:
            return None
        return hashlib.blake2b(normalized, digest_size=_KEY_BYTES).digest()


@dataclass(frozen=True)
class _ShardLayout:
    """The number of ``shards`` and repeated ``keys``. ``since`` is the version at which the shard count was set."""

    shards: int
    keys: int = 0
    since: int = 0

    def after(self, key_count_delta: int, version: int) -> _ShardLayout:
        """Return the updated layout. Over capacity, reshard to 50% average load so total rebuild cost stays linear."""
        num_keys = self.keys + key_count_delta
        if num_keys <= self.shards * _MAX_KEYS_PER_SHARD:
            return replace(self, keys=num_keys)
        return _ShardLayout(
            math.ceil(2 * num_keys / _MAX_KEYS_PER_SHARD), num_keys, version
        )

    def sharded(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column, derived from the same key prefix that ``_split_keys`` extracts."""
        key_prefix = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("bigint")
        return df.withColumn("shard", (key_prefix % self.shards).cast("int"))


class LineIndex:
    """A line deduplication index stored under ``path``. Supports one writer at a time.

    Each update writes only a delta and commits it with a single rename, so it is safe to retry after any failure.
    Rows with the same ``doc_id`` form one document. A null id also counts as a document and sorts before all others.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: LineDedupConfig = LineDedupConfig()
    ):
        self.spark = spark
        self.path = path
        self.rule = rule
        self._files = FileSystem(spark, path)
        rule_json = self._files.read_note(f"{self._version_path(0)}/rule.json")
        if rule_json and json.loads(rule_json) != asdict(rule):
            raise ValueError(
                f"The index at {path} was built with other settings: {rule_json}"
            )

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents, replacing the lines of any that are already indexed."""
        self._update(
            self._released(docs).unionByName(
                self._keys(docs).withColumn("held", lit(True))
            )
        )

    def delete(self, docs: DataFrame) -> None:
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        self._update(self._released(docs))

    def compact_into(self, path: str) -> LineIndex:
        """Compact all versions into a new index at ``path``, purging deleted documents. This index is not modified."""
        compacted = LineIndex(self.spark, path, self.rule)
        if compacted._versions():
            raise FileExistsError(f"There is an index at {path} already.")
        references = (
            self._read("references")
            .groupBy("key", "doc_id")
            .agg(expr(_IS_ACTIVE_SQL).alias("held"))
        )
        compacted._update(references.filter("held"))
        return compacted

    def repeated_keys(self) -> DataFrame:
        """Return each repeated ``key`` with its document count (``documents``) and highest document id (``keeper``)."""
        # The latest row where a key is or was repeated determines its state, so the scan can filter out all others.
        key_history = self._read("counts").filter("repeated OR was_repeated")
        latest_values = [
            max_by(name, "version").alias(name)
            for name in ("documents", "keeper", "repeated")
        ]
        return (
            key_history.groupBy("key")
            .agg(*latest_values)
            .filter("repeated")
            .drop("repeated")
        )

    def clean(
        self,
        docs: DataFrame,
        counts: bool = False,
        max_filter_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Remove repeated lines from ``text``, except in each line's ``keeper`` document.

        If ``counts`` is set, add ``n_lines`` and ``n_dropped``. Null or empty text counts as one line and is unchanged.
        Text becomes empty if all its lines are removed. The returned DataFrame does not depend on the index files.
        """
        rule = self.rule
        drop_keys_col = unique_column_name(docs, "lost_keys")
        packed_keys = unhex(array_join(collect_set(F.hex("key")), "")).alias(
            drop_keys_col
        )
        with scratch_folder(self.spark) as scratch_dir:
            candidates = materialize_as_table(
                self._probe(docs, max_filter_bytes, scratch_dir), scratch_dir
            )
            duplicates = join_lookup(
                candidates,
                materialize_as_table(self.repeated_keys(), scratch_dir),
                ["key"],
                by="doc_id",
            )
            docs_with_keys = join_by_doc_id(
                docs,
                duplicates.filter("NOT doc_id <=> keeper")
                .groupBy("doc_id")
                .agg(packed_keys),
                "left",
            )

        def drop_lines(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, keys_to_drop in batches:
                for row_slice in iter_text_slices(texts):
                    yield to_struct_array(
                        _remove_lines(texts[row_slice], keys_to_drop[row_slice], rule)
                    )

        cleaned = arrow_udf(drop_lines, _CLEANED_SCHEMA)("text", drop_keys_col)
        output_schema = _CLEANED_SCHEMA if counts else "text string"
        return with_struct_fields(docs_with_keys, cleaned, output_schema).drop(
            drop_keys_col
        )

    def _keys(self, docs: DataFrame, bank: Broadcast | None = None) -> DataFrame:
        """Return each document's distinct keys, prefiltered by the broadcast cuckoo filters in ``bank`` if given."""
        return select_id_and_text(docs).mapInArrow(
            partial(_extract_distinct_keys, rule=self.rule, bank=bank), _KEYS_SCHEMA
        )

    def _released(self, docs: DataFrame) -> DataFrame:
        """Return tombstones for all existing references of the given documents."""
        references = self._read("references")
        if self._versions():
            references = join_by_doc_id(
                references, docs.select("doc_id").distinct(), "left_semi"
            )
        return references.select("key", "doc_id", lit(False).alias("held")).distinct()

    def _update(self, references: DataFrame) -> None:
        version = self._versions()
        staging_dir = self._files.draft(self.path)

        def write_table(table: str, df: DataFrame) -> DataFrame:
            df.withColumn("version", lit(version)).write.parquet(
                f"{staging_dir}/{table}"
            )
            return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
                f"{staging_dir}/{table}"
            )

        with scratch_folder(self.spark) as scratch_dir:
            counts = write_table(
                "counts",
                self._recount(write_table("references", references), scratch_dir),
            )
            transitions = counts.filter("repeated != was_repeated")
            key_count_delta = transitions.agg(
                count_if("repeated") - count_if("was_repeated")
            ).first()[0]
            layout = self._layout().after(key_count_delta, version)
            write_table(
                "filters", self._changed_filters(transitions, layout, scratch_dir)
            )
        for name, settings in (("rule", self.rule), ("layout", layout)):
            self._files.write_note(
                f"{staging_dir}/{name}.json", json.dumps(asdict(settings))
            )
        self._files.publish(staging_dir, self._version_path(version))

    def _recount(self, changed_refs: DataFrame, scratch_dir: str) -> DataFrame:
        """Recompute the counts of keys whose references have changed."""
        references = changed_refs.withColumn("is_new", lit(True))
        if self._versions():
            affected_keys = materialize_as_table(
                changed_refs.select("key").distinct(), scratch_dir
            )
            existing_refs = join_lookup(
                self._read("references"),
                affected_keys,
                ["key"],
                by="doc_id",
                how="left_semi",
            )
            references = references.unionByName(
                existing_refs.withColumn("is_new", lit(False))
            )
        ref_states = references.groupBy("key", "doc_id").agg(
            expr(_IS_ACTIVE_SQL).alias("holds"),
            expr(
                "max(if(held AND NOT is_new, version, NULL)) = max(if(is_new, NULL, version))"
            ).alias("held"),
        )
        return ref_states.groupBy("key").agg(
            count_if("holds").alias("documents"),
            F.max(when(col("holds"), col("doc_id"))).alias("keeper"),
            (count_if("holds") >= self.rule.min_documents).alias("repeated"),
            (count_if("held") >= self.rule.min_documents).alias("was_repeated"),
        )

    def _changed_filters(
        self, transitions: DataFrame, layout: _ShardLayout, scratch_dir: str
    ) -> DataFrame:
        """Update filters for keys that crossed the threshold. Build new and overflowed shards from the exact counts."""
        unchanged_keys = (
            self.repeated_keys().join(transitions, "key", "left_anti").select("key")
        )
        members = layout.sharded(
            unchanged_keys.union(transitions.filter("repeated").select("key"))
        )
        if layout.since == self._versions():
            return members.groupBy("shard").applyInArrow(_build_filter, _FILTERS_SCHEMA)

        changes = layout.sharded(transitions).select("shard", "key", "repeated")
        cogrouped = changes.groupBy("shard").cogroup(self._filters().groupBy("shard"))
        updated = materialize_as_table(
            cogrouped.applyInArrow(_update_filter, _FILTERS_SCHEMA), scratch_dir
        )
        overflowed_shards = updated.filter(isnull("slots")).select("shard")
        if overflowed_shards.isEmpty():
            return updated
        keys_by_shard = members.join(F.broadcast(overflowed_shards), "shard").groupBy(
            "shard"
        )
        return updated.filter(isnotnull("slots")).union(
            keys_by_shard.applyInArrow(_build_filter, _FILTERS_SCHEMA)
        )

    def _probe(
        self, docs: DataFrame, max_filter_bytes: int, scratch_dir: str
    ) -> DataFrame:
        """Return the documents' candidate repeated keys. Broadcast small filters; otherwise shuffle keys by shard."""
        layout = self._layout()
        filters, shards = self._filters(), layout.shards
        if measure_bytes(filters) <= max_filter_bytes:
            return self._keys(
                docs,
                broadcast(self.spark, _load_sharded_filter(filters.toArrow(), shards)),
            )

        # Salt each shard in proportion to its probe count, so that a hot key does not overload a single task.
        probes = layout.sharded(materialize_as_table(self._keys(docs), scratch_dir))
        salt_counts = probes.groupBy("shard").agg(
            ceil(count("*") / _MAX_PROBES_PER_TASK).alias("parts")
        )
        salt_lookup = F.broadcast(materialize_as_table(salt_counts, scratch_dir))
        salted_probes = probes.join(salt_lookup, "shard").withColumn(
            "part", pmod(xxhash64("doc_id", "key"), "parts")
        )
        replicated_filters = filters.join(salt_lookup, "shard").withColumn(
            "part", expr("explode(sequence(0L, parts - 1))")
        )
        cogrouped = (
            salted_probes.drop("parts")
            .groupBy("shard", "part")
            .cogroup(replicated_filters.drop("parts").groupBy("shard", "part"))
        )
        return cogrouped.applyInArrow(
            lambda rows, stored: _filter_candidate_keys(
                rows, _load_sharded_filter(stored, shards)
            ),
            _KEYS_SCHEMA,
        )

    def _layout(self) -> _ShardLayout:
        layout_json = self._files.read_note(
            f"{self._version_path(self._versions() - 1)}/layout.json"
        )
        return (
            _ShardLayout(**json.loads(layout_json))
            if layout_json
            else _ShardLayout(self.rule.shards)
        )

    def _filters(self) -> DataFrame:
        filters = self._read("filters", since=self._layout().since)
        latest_versions = filters.groupBy("shard").agg(
            F.max("version").alias("version")
        )
        return filters.join(F.broadcast(latest_versions), ["shard", "version"]).select(
            "shard", "slots"
        )

    def _versions(self) -> int:
        return next(
            (
                int(name[1:]) + 1
                for name in self._files.names_descending(f"{self.path}/v*")
            ),
            0,
        )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:010}"

    def _read(self, table: str, since: int = 0) -> DataFrame:
        paths = [
            f"{self._version_path(version)}/{table}"
            for version in range(since, self._versions())
        ]
        schema = StructType.fromDDL(_TABLE_SCHEMAS[table])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )


def _extract_distinct_keys(
    batches: Iterator[pa.RecordBatch], rule: LineDedupConfig, bank: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            keys = [
                sorted(set(map(rule.key_of, text.split(b"\n"))) - {None})
                for text in to_utf8_bytes(batch["text"][row_slice])
            ]
            key_lists = pa.array(keys, pa.list_(pa.binary()))
            doc_ids = batch["doc_id"][row_slice].take(key_lists.value_parent_indices())
            rows = pa.record_batch({"key": key_lists.values, "doc_id": doc_ids})
            yield _filter_candidate_keys(rows, bank.value) if bank else rows


def _split_keys(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its shard prefix (first four bytes) and cuckoo filter hash (last eight bytes)."""
    fields = np.frombuffer(
        b"".join(rows["key"].to_numpy(zero_copy_only=False)), ">u4, V4, <i8"
    )
    return fields["f0"].astype(np.int64), fields["f2"].astype(np.int64)


def _build_filter(members: pa.Table) -> pa.Table:
    _, hashes = _split_keys(members)
    return _build_filter_row(members, CuckooFilter.holding(np.sort(hashes)).to_bytes())


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Return a shard's updated filter row, with null ``slots`` on overflow, or an empty table if nothing changed."""
    if changes.num_rows == 0:
        return stored.slice(0, 0)
    if stored.num_rows == 0:
        return _build_filter(changes)
    (_, hashes), is_insert = _split_keys(changes), changes["repeated"].to_numpy()
    cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
    cuckoo_filter.remove(np.sort(hashes[~is_insert]))
    try:
        cuckoo_filter.insert(np.sort(hashes[is_insert]))
    except FilterFullError:
        return _build_filter_row(changes, None)
    return _build_filter_row(changes, cuckoo_filter.to_bytes())


def _build_filter_row(shard_rows: pa.Table, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": shard_rows["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _load_sharded_filter(filters: pa.Table, shards: int) -> ShardedCuckooFilter:
    return ShardedCuckooFilter(
        dict(
            zip(filters["shard"].to_pylist(), filters["slots"].to_pylist(), strict=True)
        ),
        shards,
    )


def _filter_candidate_keys(
    probes: pa.Table | pa.RecordBatch, bank: ShardedCuckooFilter
) -> pa.Table | pa.RecordBatch:
    key_prefixes, hashes = _split_keys(probes)
    return probes.select(["key", "doc_id"]).filter(
        pa.array(bank.may_hold(key_prefixes % bank.shards, hashes))
    )


def _remove_lines(
    texts: pa.Array, keys_to_drop: pa.Array, rule: LineDedupConfig
) -> dict:
    cleaned_texts = []
    line_counts = []
    dropped_counts = []
    for text, packed_keys in zip(
        texts.to_pylist(), keys_to_drop.to_pylist(), strict=True
    ):
        retained_lines = lines = (text or "").split("\n")
        if packed_keys:
            duplicate_keys = {
                packed_keys[start : start + _KEY_BYTES]
                for start in range(0, len(packed_keys), _KEY_BYTES)
            }
            retained_lines = [
                line
                for line in lines
                if rule.key_of(line.encode()) not in duplicate_keys
            ]
        cleaned_texts.append("\n".join(retained_lines) if packed_keys else text)
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(retained_lines))
    return {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_lines": line_counts,
        "n_dropped": dropped_counts,
    }


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig(), counts: bool = False
) -> DataFrame:
    """Deduplicate lines across ``docs`` using a temporary index. See ``LineIndex.clean``."""
    with scratch_folder(docs.sparkSession) as path:
        index = LineIndex(docs.sparkSession, path, rule)
        index.insert(docs)
        return index.clean(docs, counts)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and SHA-256 of the remaining text."""
    return remove_repeated_lines(read_documents(spark, data_dir), counts=True).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )

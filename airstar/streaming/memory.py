"""Streaming deduplication that handles arbitrarily late data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airstar.operators.dedup import first_by_key
from airstar.operators.joins import anti_join_null_safe, build_pushdown_filter
from airstar.sources.tables import COMMIT, AppendTable


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores a stream's deduplicated rows, each committed under the id of the batch it first appeared in.

    Without a watermark, ``dropDuplicates`` would keep every key in executor state indefinitely and shuffle all copies
    of a row to one task. This store keeps history in files and compares a batch only with the hours or dates in its
    ``narrow_by`` column, whose value must be the same across duplicates. The rows that a batch added can be read again
    when it is replayed.
    """

    table: AppendTable
    identity: Sequence[str]
    narrow_by: str | None = None
    order: Sequence[str] = ()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the first row for each new ``identity`` key. Without ``order``, rows sharing a key must be equal."""
        if self.table.is_replay(batch_id):
            return
        new_df = (
            first_by_key(df, self.identity, self.order) if self.order else df.distinct()
        )
        if not self.table.is_unwritten():
            existing_df = (
                self.table.read().filter(build_pushdown_filter(df, self.narrow_by))
                if self.narrow_by
                else self.table.read()
            )
            new_df = anti_join_null_safe(new_df, existing_df, self.identity)
        self.table.append(new_df, batch_id)

    def brought_by(self, batch_id: int) -> DataFrame:
        return self.table.history().filter(col(COMMIT) == batch_id).drop(COMMIT)

    def before(self, batch_id: int) -> DataFrame:
        return self.table.read(before=batch_id)

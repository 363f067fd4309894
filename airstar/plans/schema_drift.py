"""Schema drift handling: profile the fields each feed actually sends and evolve table schemas for new measures."""

from __future__ import annotations

import json
import math
import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    rint,
    transform,
    when,
)

from airstar.functions.json_fields import flatten_json, parse_json_number, json_shape
from airstar.functions.json_text import ARRAY, OBJECT, VALID
from airstar.functions.times import timestamp_to_epoch
from airstar.operators.columns import union_by_name
from airstar.plans.normalize import READING_TIME
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import BIGINT, FEEDS, MEASURE_PREFIXES, WEATHER, struct
from airstar.sources.filesystem import FileSystem
from airstar.sources.inputs import Inputs
from airstar.sources.service import body_verdict
from airstar.sources.tables import AppendTable

# Query planning slows sharply on wide tables, so a feed's measures are stored in column groups of at most this size.
MAX_COLUMNS_PER_GROUP = 500


def _filter_valid_responses(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(body_verdict(OBJECT) == VALID)


def _flat_fields(feed: Column, body: Column, prefix: str = "") -> Column:
    """Flatten a response body using the star schema's column names, keeping only the first condition or reading."""
    return flatten_json(
        body, when(feed == WEATHER, "weather").otherwise("list"), feed, prefix
    )


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """Profile each feed's flattened fields: inferred type, filled and missing counts, and first-seen time.

    Only valid responses count. They are grouped by JSON shape first, so the expensive flattening runs once per shape
    rather than once per response.
    """
    shapes_df = (
        _filter_valid_responses(responses_df)
        .groupBy("feed", json_shape(col("body")).alias("body"))
        .agg(count("*").alias("filled"), F.min("received_at").alias("first_seen"))
    )
    value = col("value")
    number = parse_json_number(value)
    value_type = (
        when(value.startswith('"'), "text")
        .when(value.startswith(ARRAY), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(number == rint(number), "integer")
        .otherwise("decimal")
    )
    # Append a null sentinel field to every shape so the same pass also counts each feed's responses.
    fields = concat(_flat_fields(col("feed"), col("body")), array(lit(None)))
    counts_df = materialize(
        shapes_df.select("feed", "filled", "first_seen", inline(fields))
        .groupBy("feed", col("name").alias("column_name"), value_type.alias("kind"))
        .agg(F.sum("filled").alias("filled"), F.min("first_seen").alias("first_seen"))
    )
    totals_df = counts_df.filter(isnull("column_name")).select(
        "feed", col("filled").alias("responses")
    )
    common_type = (
        when(count("*") == 1, F.min("kind"))
        .when(bool_and(col("kind").isin("integer", "decimal")), "decimal")
        .otherwise("mixed")
    )
    return (
        counts_df.filter(isnotnull("column_name"))
        .groupBy("feed", "column_name")
        .agg(
            common_type.alias("kind"),
            F.sum("filled").alias("filled"),
            F.min("first_seen").alias("first_seen"),
        )
        # Safe to broadcast: one row per feed, and there are only two feeds.
        .join(broadcast(totals_df), "feed")
        .selectExpr(
            "feed",
            "column_name",
            "kind",
            "filled",
            "responses - filled AS missing",
            "first_seen",
        )
    )


def extract_measures(feed: str, body: Column) -> Column:
    """Extract a map of flattened measure name to numeric value from a valid response body."""

    def is_measure(field: Column) -> Column:
        return (field["name"] != READING_TIME) & parse_json_number(
            field["value"]
        ).isNotNull()

    fields = _flat_fields(lit(feed), body, MEASURE_PREFIXES[feed])
    return map_from_entries(F.filter(fields, is_measure)).cast("map<string, double>")


def collect_measure_names(df: DataFrame, map_column: str) -> list[str]:
    """Return the sorted distinct keys of ``map_column``, collected to the driver because each becomes a column."""
    return sorted(
        name
        for (name,) in df.select(explode(map_keys(map_column))).distinct().collect()
    )


def encode_column_name(measure: str) -> str:
    """Percent-encode characters that are unsafe in a column name.

    Uppercase letters are encoded too, because Spark is case-insensitive and the feeds are case-sensitive.
    """
    return re.sub(
        "[^a-z0-9_]",
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        measure,
    )


class MeasureTable:
    """Wide table of one feed's measures, with a row per response and a column per measure seen so far.

    Columns are vertically partitioned into ``groups`` of up to ``group_columns``, each keyed by ``response_id``. The
    first group determines which responses are visible and is written last, so readers do not see a partial append
    until a retry completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: str,
        group_columns: int = MAX_COLUMNS_PER_GROUP,
    ):
        self.spark = spark
        self.path = path
        self.feed = feed
        self.group_columns = group_columns
        last_group = next(
            FileSystem(spark, path).names_descending(f"{path}/columns_*"), "columns_0"
        )
        self.groups = [
            self._group(index)
            for index in range(int(last_group.removeprefix("columns_")) + 1)
        ]

    def append(self, responses_df: DataFrame) -> None:
        """Append the feed's valid responses. Each new measure adds a column that is null for existing rows."""
        valid_df = _filter_valid_responses(
            responses_df.filter(col("feed") == self.feed)
        )
        measures_df = materialize(
            valid_df.select(
                "response_id", extract_measures(self.feed, col("body")).alias("sent")
            )
        )
        existing_names = [
            unquote(name) for group in self.groups for name in group.schema.names[1:]
        ]
        names = list(
            dict.fromkeys(existing_names + collect_measure_names(measures_df, "sent"))
        )
        self.groups += map(
            self._group,
            range(len(self.groups), math.ceil(len(names) / self.group_columns)),
        )
        commit = self.groups[0].next_commit()

        def write_group(index: int) -> None:
            group_measures = names[
                index * self.group_columns : (index + 1) * self.group_columns
            ]
            # Use one lookup expression for the whole group to keep the query plan small.
            amounts_df = measures_df.withColumn(
                "amounts",
                transform(
                    _array_literal(group_measures), lambda name: col("sent")[name]
                ),
            )
            columns = [
                f"amounts[{i}] AS `{encode_column_name(name)}`"
                for i, name in enumerate(group_measures)
            ]
            self.groups[index].append(
                amounts_df.selectExpr("response_id", *columns), commit
            )

        run_concurrently(
            self.spark,
            [partial(write_group, index) for index in range(1, len(self.groups))],
        )
        write_group(0)

    def cells(self) -> DataFrame:
        """Unpivot to long format: one row per response and measure, with a null amount for missing measures."""

        def unpivot(df: DataFrame) -> DataFrame:
            columns = df.columns[1:]
            amounts = expr(f"array({', '.join(f'`{name}`' for name in columns)})").cast(
                "array<double>"
            )
            exploded_df = df.select(
                "response_id", posexplode(amounts).alias("at", "amount")
            )
            measure = _array_literal([unquote(name) for name in columns])[
                col("at")
            ].alias("measure")
            return exploded_df.select(
                "response_id", measure, lit(self.feed).alias("feed"), "amount"
            )

        first_df, *other_dfs = (group.read() for group in self.groups)
        aligned_dfs = [
            first_df.select("response_id").join(df, "response_id", "left")
            for df in other_dfs
        ]
        return union_by_name(map(unpivot, [first_df, *aligned_dfs]))

    def _group(self, index: int) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/columns_{index:06}",
            struct(response_id=BIGINT),
            widening=True,
        )


def _array_literal(names: list[str]) -> Column:
    """Build a string array from a single JSON literal, which is much faster than creating one literal per name."""
    return from_json(lit(json.dumps(names)), "array<string>")


def unify_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened columns observed in the feeds, with their inferred types and fill counts."""
    return profile_fields(Inputs(spark, data_dir).feed_responses())


def widen_fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs into a ``MeasureTable`` per feed in two chronological batches and return the unpivoted rows."""
    responses_df = Inputs(spark, data_dir).feed_responses()
    run_dir = run_folder(spark, "widen_fact_measures")
    run_epoch = timestamp_to_epoch("run_at")
    midpoint = responses_df.agg((F.min(run_epoch) + F.max(run_epoch)) / 2).first()[0]

    def load_feed(feed: str) -> DataFrame:
        table = MeasureTable(spark, f"{run_dir}/{feed}", feed)
        table.append(responses_df.filter(run_epoch <= midpoint))
        table.append(responses_df.filter(run_epoch > midpoint))
        return table.cells()

    return union_by_name(
        run_concurrently(spark, [partial(load_feed, feed) for feed in FEEDS])
    )

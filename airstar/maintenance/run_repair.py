"""Repair foreign keys when dimensions were renumbered between runs and the run that wrote each fact is known.

All facts in a run share one numbering, so the mapping inferred by matching its weather facts to the log also applies
to its pollutant facts. A key maps to the member identified by a majority of its matched facts in that run. At least two
must agree, so a single outlier cannot set the mapping. A key without such a majority takes the offset of the resolved
keys on either side if both offsets are equal, because renumbering preserves the order of the members in between.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, last, max_by, when

from airstar.maintenance.key_repair import (
    DOUBTFUL,
    REPAIRED_DIMENSIONS,
    REPOINTED,
    SOUND,
    match_facts_to_log,
    get_logged_observations,
    apply_repaired_keys,
    write_repaired_facts,
)
from airstar.operators.columns import union_by_name
from airstar.operators.joins import join_lookup
from airstar.plans.lookups import with_key
from airstar.runtime import map_concurrently, materialize, run_folder
from airstar.schemas import DIMENSIONS, FACTS, WEATHER, WEATHER_FACT, Dimension, Fact
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star


def repair_runs(
    facts: Mapping[Fact, DataFrame], star: Star, weather_log: DataFrame
) -> dict[Fact, DataFrame]:
    """Repoint facts to the current dimensions in ``star`` by ``run_at``, adding their original keys and a ``status``.

    Facts are never partially repaired: a fact with any unresolved key is marked doubtful and left unchanged.
    """
    matched_facts = materialize(
        match_facts_to_log(
            facts[WEATHER_FACT], get_logged_observations(star, weather_log)
        )
    )
    key_mappings = map_concurrently(
        weather_log.sparkSession,
        REPAIRED_DIMENSIONS,
        lambda dim: _infer_run_key_mappings(facts, star, dim, matched_facts),
    )

    def remap_keys(fact: Fact) -> DataFrame:
        df = facts[fact]
        for dimension, key_mapping in key_mappings.items():
            lookup_df = key_mapping.toDF(
                "run_at", dimension.key, f"repaired_{dimension.key}"
            )
            df = join_lookup(
                df, lookup_df, ["run_at", dimension.key], by=fact.key, how="left"
            )
        unresolved_sql = " OR ".join(
            f"({dim.key} IS NOT NULL AND repaired_{dim.key} IS NULL)"
            for dim in REPAIRED_DIMENSIONS
        )
        changed_sql = " OR ".join(
            f"{dim.key} != repaired_{dim.key}" for dim in REPAIRED_DIMENSIONS
        )
        status = (
            when(expr(unresolved_sql), DOUBTFUL)
            .when(expr(changed_sql), REPOINTED)
            .otherwise(SOUND)
        )
        return apply_repaired_keys(df.withColumn("status", status), facts[fact].columns)

    return {fact: remap_keys(fact) for fact in facts}


def _infer_run_key_mappings(
    facts: Mapping[Fact, DataFrame],
    star: Star,
    dimension: Dimension,
    matched_facts: DataFrame,
) -> DataFrame:
    """Return ``(run_at, stored, target)`` for every resolvable key used in each run."""
    stored_key = col(dimension.key).alias("stored")
    join_keys = ["run_at", "stored"]
    members = with_key(
        star[dimension].select(stored_key, dimension.natural_key), star, dimension
    )
    members = members.select("stored", col(dimension.key).alias("member"))
    votes = (
        matched_facts.groupBy(
            "run_at", stored_key, col(f"logged_{dimension.key}").alias("named")
        )
        .count()
        .dropna()
    )
    has_majority = (2 * F.max("count") > F.sum("count")) & (F.max("count") > 1)
    majority_keys = votes.groupBy(*join_keys).agg(
        when(has_majority, max_by("named", "count")).alias("named")
    )

    used_keys = (
        union_by_name(df.select("run_at", stored_key) for df in facts.values())
        .distinct()
        .dropna()
    )
    # Keep a key that still references the correct member, even if that member also has a lower key.
    offset = when(col("named") == col("member"), 0).otherwise(
        col("named") - col("stored")
    )
    # Each window partition has one row per member, regardless of the number of facts in the run.
    prev_offset, next_offset = (
        last(offset, ignorenulls=True).over(Window.partitionBy("run_at").orderBy(order))
        for order in (asc("stored"), desc("stored"))
    )
    candidate_mappings = (
        used_keys.join(majority_keys, join_keys, "left")
        .join(members, "stored", "left")
        .select(
            *join_keys,
            (col("stored") + when(prev_offset == next_offset, prev_offset)).alias(
                "target"
            ),
        )
    )
    valid_mappings = candidate_mappings.join(
        members.select(col("stored").alias("target")), "target", "left_semi"
    )
    return materialize(valid_mappings.select(*join_keys, "target"))


def repair_renumbered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the shifted fact tables with keys remapped per run, and return every fact's keys and status."""
    inputs = Inputs(spark, data_dir)
    facts = {fact: inputs.shifted(fact) for fact in FACTS}
    repaired_facts = repair_runs(
        facts, inputs.stored_star(DIMENSIONS), inputs.log(WEATHER)
    )
    return write_repaired_facts(
        spark, repaired_facts, run_folder(spark, "repair_renumbered_runs")
    )

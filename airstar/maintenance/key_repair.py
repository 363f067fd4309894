"""Repair foreign keys in the fact tables after a dimension's surrogate keys were renumbered.

Dropping or inserting a member and renumbering the rest shifts every later key. Facts written before that reference the
wrong member or none, while later facts are correct. The change is not recorded, so it is inferred from the weather log.

A *matched fact* is a weather fact whose hours and measures match logged observations that all identify one member.
Based on the matched facts, a stored key is considered shifted if

* all matched facts for which it is incorrect identify the same member, and
* no matched fact written up to the last of them is correct with this key or a higher one, as renumbering implies.

Dangling keys with no matched fact take the offset of the matched dangling keys, if those all have the same offset.
A weather fact is repointed if its key is shifted and either the key is dangling or the fact was written no later than
the last incorrect matched fact.

Pollutant facts cannot be checked against the log, but those written before the renumbering have the lowest surrogate
keys. That range extends to the last fact that is valid only after remapping, because it has a dangling key or a city
and condition pair that was never observed, and on to the end of that fact's hour. It ends before the first fact that
is valid only as stored. The full mapping is applied to every fact in the range and to no others.

Every fact gets a ``status``. It is marked *doubtful* and left unchanged if its key is still dangling, if the log
contradicts it, or if it has a shifted key and it is unclear whether it was written before or after the renumbering.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from airstar.operators.columns import union_by_name
from airstar.operators.joins import join_null_safe, join_lookup, anti_join_null_safe
from airstar.operators.ordered import with_preceding_max
from airstar.plans.lookups import with_key, with_observation_keys
from airstar.plans.normalize import flatten_weather
from airstar.plans.transform import to_listing_rows
from airstar.runtime import map_concurrently, materialize, run_folder
from airstar.schemas import (
    FACTS,
    LOCATION_DIM,
    POLLUTANTS_FACT,
    WEATHER,
    WEATHER_DIM,
    WEATHER_FACT,
    Dimension,
    Fact,
)
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star
from airstar.sources.tables import SnapshotTable

SOUND = "sound"
REPOINTED = "repointed"
DOUBTFUL = "doubtful"
REPAIRED_DIMENSIONS = (LOCATION_DIM, WEATHER_DIM)

_KEY_COLUMNS = [dimension.key for dimension in REPAIRED_DIMENSIONS]
_STORED_KEY_COLUMNS = [f"stored_{key}" for key in _KEY_COLUMNS]
_REPAIRED_KEY_COLUMNS = [f"repaired_{key}" for key in _KEY_COLUMNS]
_CONTENT_COLUMNS = [
    name for name in WEATHER_FACT.attributes if name not in _KEY_COLUMNS
]
_NO_FACT, _EVERY_FACT = -(2**63), 2**63 - 1


def repair_keys(star: Star, weather_log: DataFrame) -> dict[Fact, DataFrame]:
    """Return both fact tables with repaired keys and a ``status`` column.

    The original keys are preserved in ``stored_location_sk`` and ``stored_weather_sk``.
    """
    observations = materialize(get_logged_observations(star, weather_log))
    matched_facts = materialize(match_facts_to_log(star[WEATHER_FACT], observations))
    shifts = map_concurrently(
        weather_log.sparkSession,
        REPAIRED_DIMENSIONS,
        lambda dimension: find_key_shifts(star, dimension, matched_facts),
    )
    weather_df = _repair_weather(star[WEATHER_FACT], shifts, matched_facts)
    known_pairs = (
        weather_df.filter(col("status") != DOUBTFUL)
        .select(*_KEY_COLUMNS)
        .union(observations.select(*_KEY_COLUMNS))
        .distinct()
    )
    pollutants_df = _repair_pollutants(
        star[POLLUTANTS_FACT], shifts, materialize(known_pairs)
    )
    return {WEATHER_FACT: weather_df, POLLUTANTS_FACT: pollutants_df}


def _repair_weather(
    fact_df: DataFrame, shifts: Mapping[Dimension, DataFrame], matched_facts: DataFrame
) -> DataFrame:
    fact_key = WEATHER_FACT.key
    logged_keys = matched_facts.select(
        fact_key, *[f"logged_{key}" for key in _KEY_COLUMNS]
    )
    repaired_cols = {
        f"repaired_{key}": expr(f"if({fact_key} <= {key}_until, {key}_target, {key})")
        for key in _KEY_COLUMNS
    }
    df = _join_key_shifts(
        fact_df.join(logged_keys, fact_key, "left"), shifts, by=fact_key
    ).withColumns(repaired_cols)
    is_invalid = _any_key_matches(
        "repaired_{key} = {key} AND ({key}_member IS NULL OR {key}_member != logged_{key})"
    )
    status = (
        when(_any_key_matches("repaired_{key} != {key}"), REPOINTED)
        .when(is_invalid, DOUBTFUL)
        .otherwise(SOUND)
    )
    return apply_repaired_keys(df.withColumn("status", status), fact_df.columns)


def _repair_pollutants(
    fact_df: DataFrame, shifts: Mapping[Dimension, DataFrame], known_pairs: DataFrame
) -> DataFrame:
    fact_key = col(POLLUTANTS_FACT.key)
    key_pairs = fact_df.groupBy(*_KEY_COLUMNS).agg(
        F.min(fact_key).alias("first_use"), F.max(fact_key).alias("last_use")
    )
    repaired_cols = {
        f"repaired_{key}": coalesce(f"{key}_target", key) for key in _KEY_COLUMNS
    }
    key_pairs = _join_key_shifts(key_pairs, shifts, by="first_use").withColumns(
        repaired_cols
    )
    for keys, flag in (
        (_KEY_COLUMNS, "fits_stored"),
        (_REPAIRED_KEY_COLUMNS, "fits_repaired"),
    ):
        key_pairs = join_null_safe(
            key_pairs, known_pairs.toDF(*keys).withColumn(flag, lit(True)), keys, "left"
        ).fillna(False, flag)
    is_recovered = _any_key_matches("{key}_member IS NULL AND {key}_target IS NOT NULL")
    flag_cols = {
        "is_older": is_recovered | expr("fits_repaired AND NOT fits_stored"),
        "is_newer": ~is_recovered & expr("fits_stored AND NOT fits_repaired"),
        "is_shifted": _any_key_matches("repaired_{key} != {key}"),
        "dangles": _any_key_matches("{key} IS NOT NULL AND {key}_member IS NULL"),
    }
    key_pairs = materialize(key_pairs.withColumns(flag_cols))
    last_pre_shift, first_post_shift = key_pairs.agg(
        coalesce(F.max(when(col("is_older"), col("last_use"))), lit(_NO_FACT)),
        coalesce(F.min(when(col("is_newer"), col("first_use"))), lit(_EVERY_FACT)),
    ).first()

    in_repair_range = (fact_key <= _find_last_key_of_hour(fact_df, last_pre_shift)) & (
        fact_key < first_post_shift
    )
    may_predate_shift = (fact_key < first_post_shift) | (fact_key <= last_pre_shift)
    status = (
        when(col("is_shifted") & in_repair_range, REPOINTED)
        .when(col("dangles") | (col("is_shifted") & may_predate_shift), DOUBTFUL)
        .otherwise(SOUND)
    )
    candidate_pairs = key_pairs.filter("is_shifted OR dangles").select(
        *_KEY_COLUMNS, *_REPAIRED_KEY_COLUMNS, "is_shifted", "dangles"
    )
    df = join_lookup(
        fact_df, candidate_pairs, _KEY_COLUMNS, by=POLLUTANTS_FACT.key, how="left"
    )
    return apply_repaired_keys(df.withColumn("status", status), fact_df.columns)


def _find_last_key_of_hour(fact_df: DataFrame, start_key: int) -> int:
    """Return the end of the surrogate key range from ``start_key`` in which all pollutant facts share one hour.

    A run writes the facts for an hour together.
    """
    fact_key = col(POLLUTANTS_FACT.key)
    if start_key == _NO_FACT:
        return start_key
    hour_sk = fact_df.filter(fact_key == start_key).agg(F.min("date_sk")).first()[0]
    other_hours_df = fact_df.filter(
        (fact_key > start_key) & ~col("date_sk").eqNullSafe(hour_sk)
    )
    return other_hours_df.agg(coalesce(F.min(fact_key) - 1, lit(_EVERY_FACT))).first()[
        0
    ]


def _join_key_shifts(
    df: DataFrame, shifts: Mapping[Dimension, DataFrame], by: str
) -> DataFrame:
    for dimension, shift_df in shifts.items():
        lookup_df = shift_df.toDF(
            dimension.key, *[f"{dimension.key}_{name}" for name in shift_df.columns[1:]]
        )
        df = join_lookup(df, lookup_df, [dimension.key], by, "left")
    return df


def _any_key_matches(condition: str) -> Column:
    """Check whether a SQL condition templated on ``{key}`` is true for the location key or the weather key."""
    return expr(
        " OR ".join(f"({condition.format(key=key)}) IS TRUE" for key in _KEY_COLUMNS)
    )


def find_key_shifts(
    star: Star, dimension: Dimension, matched_facts: DataFrame
) -> DataFrame:
    """Return ``(stored, member, target, until)`` for each existing or shifted key.

    ``member`` is the lowest key of the member it currently references, and ``until`` is the last weather fact affected.
    """
    members = with_key(
        star[dimension].withColumnRenamed(dimension.key, "stored"), star, dimension
    )
    members = materialize(members.select("stored", col(dimension.key).alias("member")))
    evidence = _evaluate_key_evidence(matched_facts, dimension, members)
    confirmed_shifts = evidence.filter("is_shifted")

    offset = col("target") - col("stored")
    common_offset = (
        confirmed_shifts.filter("dangles")
        .agg(when(F.min(offset) == F.max(offset), F.min(offset)))
        .first()[0]
    )
    used_keys = union_by_name(
        star[fact].select(col(dimension.key).alias("stored")) for fact in FACTS
    ).distinct()
    known_keys = members.select("stored").union(evidence.select("stored"))
    inferred_shifts = anti_join_null_safe(used_keys, known_keys, ["stored"]).withColumn(
        "target", col("stored") + common_offset
    )
    inferred_shifts = inferred_shifts.join(
        members.select(col("stored").alias("target")), "target", "left_semi"
    )

    last_affected = when(~col("dangles"), col("last_wrong")).otherwise(_EVERY_FACT)
    shifts = union_by_name([confirmed_shifts, inferred_shifts]).select(
        "stored", "target", last_affected.alias("until")
    )
    return materialize(members.join(shifts, "stored", "full"))


def _evaluate_key_evidence(
    matched_facts: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """For each ``stored`` key in the matched facts, flag whether it ``dangles`` and ``is_shifted`` to ``target``."""
    stored_key = col(dimension.key).alias("stored")
    logged_key = col(f"logged_{dimension.key}").alias("logged")
    range_aggs = [
        F.min(WEATHER_FACT.key).alias("first"),
        F.max(WEATHER_FACT.key).alias("last"),
    ]
    fact_ranges = (
        matched_facts.groupBy(stored_key, logged_key).agg(*range_aggs).dropna()
    )
    is_correct = col("member").eqNullSafe(col("logged"))
    candidate_target = when(~is_correct, col("logged"))
    key_stats = (
        join_null_safe(fact_ranges, members, ["stored"], "left")
        .groupBy("stored", isnull("member").alias("dangles"))
        .agg(
            when(
                F.min(candidate_target) == F.max(candidate_target),
                F.min(candidate_target),
            ).alias("target"),
            F.max(when(~is_correct, col("last"))).alias("last_wrong"),
            F.min(when(is_correct, col("first"))).alias("first_right"),
        )
    )
    # Negate the key and the value to compute the minimum over higher keys as a maximum over preceding rows.
    negated_df = key_stats.withColumns(
        {"minus_key": -col("stored"), "minus_first": -col("first_right")}
    )
    running_max_df = with_preceding_max(
        negated_df, [], ["minus_key"], "minus_first", "minus_first_above"
    )
    is_contradicted = least("first_right", -col("minus_first_above")) <= col(
        "last_wrong"
    )
    return materialize(
        running_max_df.withColumn(
            "is_shifted", isnotnull("target") & ~is_contradicted.eqNullSafe(True)
        )
    )


def get_logged_observations(star: Star, weather_log: DataFrame) -> DataFrame:
    """Return observations for stored hours with current keys. ``weather_sk`` is null if no condition was logged."""
    keyed_df = with_observation_keys(flatten_weather(weather_log), star).filter(
        isnotnull("date_sk")
    )
    observations = keyed_df.withColumn(
        "weather_sk", when(isnotnull("weather_id"), col("weather_sk"))
    )
    return observations.select(*_KEY_COLUMNS, *_CONTENT_COLUMNS, "city", "weather_id")


def match_facts_to_log(fact_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Join weather facts to the log on their content columns, adding each logged key on which all matches agree."""
    logged_key_aggs = [
        when(F.min(dim.natural_key) == F.max(dim.natural_key), F.min(dim.key)).alias(
            f"logged_{dim.key}"
        )
        for dim in REPAIRED_DIMENSIONS
    ]
    logged_keys = (
        observations.filter(isnotnull("main_temp"))
        .groupBy(*_CONTENT_COLUMNS)
        .agg(*logged_key_aggs)
    )
    return join_null_safe(fact_df, logged_keys, _CONTENT_COLUMNS).drop(
        *_CONTENT_COLUMNS
    )


def apply_repaired_keys(fact_df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply the ``repaired_`` keys to repointed facts, and save every fact's original keys in ``stored_`` columns."""
    original_cols = dict(zip(_STORED_KEY_COLUMNS, map(col, _KEY_COLUMNS), strict=True))
    repaired_cols = {
        key: expr(f"if(status = '{REPOINTED}', repaired_{key}, {key})")
        for key in _KEY_COLUMNS
    }
    return (
        fact_df.withColumns(original_cols)
        .withColumns(repaired_cols)
        .select(*columns, *original_cols, "status")
    )


def write_repaired_facts(
    spark: SparkSession, repaired_facts: Mapping[Fact, DataFrame], path: str
) -> DataFrame:
    """Write the facts under ``path`` with their original columns, and return their old and new keys and status."""

    def write(fact: Fact) -> DataFrame:
        df = repaired_facts[fact]
        SnapshotTable(
            spark, f"{path}/{fact.name}", df.drop(*_STORED_KEY_COLUMNS, "status").schema
        ).replace(df)
        return to_listing_rows(
            fact,
            df,
            *_STORED_KEY_COLUMNS,
            *_KEY_COLUMNS,
            (col("status") == REPOINTED).alias("repointed"),
            "status",
        )

    return union_by_name(map_concurrently(spark, repaired_facts, write).values())


def repair_shifted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of both fact tables with shifted keys repaired, and return every fact's keys and status."""
    inputs = Inputs(spark, data_dir)
    repaired_facts = repair_keys(inputs.stored_star(), inputs.log(WEATHER))
    return write_repaired_facts(
        spark, repaired_facts, run_folder(spark, "repair_shifted_keys")
    )

"""Named dataset queries of the stat site, each a function of ``(spark, base)``.

``base`` is a folder holding the landed tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfstat.plans.site import build


def teamstandard(spark: SparkSession, base: str) -> DataFrame:
    """Per-team goals, assists, cards and expected goals from the squad table of stats pages."""
    return build(spark, base, "teamstandard")


def opponentstandard(spark: SparkSession, base: str) -> DataFrame:
    """Per-team numbers conceded, from the opponent table of stats pages."""
    return build(spark, base, "opponentstandard")


def playerstandard(spark: SparkSession, base: str) -> DataFrame:
    """Per-player goals, assists, cards, expected goals and per-90 rates."""
    return build(spark, base, "playerstandard")


def players_misc(spark: SparkSession, base: str) -> DataFrame:
    """Per-player fouls, offsides, recoveries and aerial duels."""
    return build(spark, base, "players_misc")


def playingtime(spark: SparkSession, base: str) -> DataFrame:
    """Per-player minutes shares and on-pitch team results."""
    return build(spark, base, "playingtime")


def defensivestats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player tackles, pressures, blocks and clearances."""
    return build(spark, base, "defensivestats")


def shootingstats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player shots, shot distance and finishing."""
    return build(spark, base, "shootingstats")


def creativestats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player shot- and goal-creating actions."""
    return build(spark, base, "creativestats")


def passingstats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player passes by distance, key passes and progressive passes."""
    return build(spark, base, "passingstats")


def passtypestats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player pass types, heights, body parts and outcomes."""
    return build(spark, base, "passtypestats")


def possessionstats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player touches, dribbles, carries and receptions."""
    return build(spark, base, "possessionstats")


def keeperbasic(spark: SparkSession, base: str) -> DataFrame:
    """Per-goalkeeper goals conceded, saves, clean sheets and penalties."""
    return build(spark, base, "keeperbasic")


def keeperadvanced(spark: SparkSession, base: str) -> DataFrame:
    """Per-goalkeeper post-shot xG, launches, goal kicks, crosses stopped and sweeping."""
    return build(spark, base, "keeperadvanced")

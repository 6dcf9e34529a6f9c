"""Name-to-id lookups for teams and arenas.

Dimension rows arrive dirty: a name under two ids, an alias that equals
another team's name, stale aliases without an id. Each lookup reduces them to
exactly one id per exact, case-sensitive name, so a lookup join can never
multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_lookup(teams: DataFrame, aliases: DataFrame, alias_wins: bool = True) -> DataFrame:
    """``(name, team_id)``, one row per distinct exact name.

    The union of team names and aliases with non-NULL ids. When a name occurs
    in both sources, the aliases decide if ``alias_wins`` (the rule for game
    pages), else the team names decide (the rule for stat pages). Among the
    deciding rows the highest id wins.
    """
    alias_rank, team_rank = (1, 0) if alias_wins else (0, 1)
    names = teams.select(
        F.col("team_name").alias("name"), F.col("team_id"), F.lit(team_rank).alias("prio")
    ).unionByName(
        aliases.select(
            F.col("alias_name").alias("name"),
            F.col("canonical_team_id").alias("team_id"),
            F.lit(alias_rank).alias("prio"),
        )
    )
    return (
        names.where(F.col("team_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max(F.struct("prio", "team_id")).alias("w"))
        .select("name", F.col("w.team_id").alias("team_id"))
    )


def arena_lookup(arenas: DataFrame) -> DataFrame:
    """``(arena_name, arena_id, team_id, rows)``: the lowest arena id per exact name."""
    return (
        arenas.where(F.col("arena_name").isNotNull())
        .groupBy("arena_name")
        .agg(F.min(F.struct("arena_id", "team_id")).alias("w"), F.count(F.lit(1)).alias("rows"))
        .select("arena_name", F.col("w.arena_id").alias("arena_id"),
                F.col("w.team_id").alias("team_id"), "rows")
    )


def resolve(df: DataFrame, lookup: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Left-join ``lookup`` on ``name_col``, adding ``id_col`` (NULL when unknown)."""
    lk = lookup.select(F.col("name").alias(f"__n_{id_col}"), F.col("team_id").alias(id_col))
    return df.join(lk, F.col(name_col) == F.col(f"__n_{id_col}"), "left").drop(f"__n_{id_col}")


def dimension_conflicts(teams: DataFrame, aliases: DataFrame, arenas: DataFrame) -> DataFrame:
    """Names that map to several ids: team names and aliases together, and arenas."""
    team_names = teams.select(F.col("team_name").alias("name"), F.col("team_id").alias("id")).unionByName(
        aliases.select(F.col("alias_name").alias("name"), F.col("canonical_team_id").alias("id"))
    )
    t = (
        team_names.where(F.col("id").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select(F.lit("team").alias("source"), "name", "ids")
    )
    a = (
        arenas.groupBy(F.col("arena_name").alias("name"))
        .agg(F.array_sort(F.collect_set("arena_id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select(F.lit("arena").alias("source"), "name", "ids")
    )
    return t.unionByName(a)


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the lookups above return; tests compare the Spark jobs with it.

def _team_lookup_sql(alias_prio: int, team_prio: int) -> str:
    return f"""
WITH names AS (
  SELECT team_name AS name, team_id, {team_prio} AS prio FROM teams WHERE team_id IS NOT NULL
  UNION ALL
  SELECT alias_name, canonical_team_id, {alias_prio} FROM team_aliases WHERE canonical_team_id IS NOT NULL
)
SELECT name, max(team_id) AS team_id
FROM (SELECT *, max(prio) OVER (PARTITION BY name) AS top FROM names WHERE name IS NOT NULL)
WHERE prio = top
GROUP BY name
"""


TEAM_LOOKUP_ALIAS_WINS_SQL = _team_lookup_sql(alias_prio=1, team_prio=0)
TEAM_LOOKUP_TEAM_WINS_SQL = _team_lookup_sql(alias_prio=0, team_prio=1)

ARENA_LOOKUP_SQL = """
SELECT arena_name, min(arena_id) AS arena_id, arg_min(team_id, arena_id) AS team_id, count(*) AS rows
FROM arenas WHERE arena_name IS NOT NULL
GROUP BY arena_name
"""

DIMENSION_CONFLICTS_SQL = """
SELECT 'team' AS source, name, list_sort(list(DISTINCT id)) AS ids
FROM (SELECT team_name AS name, team_id AS id FROM teams
      UNION ALL SELECT alias_name, canonical_team_id FROM team_aliases)
WHERE id IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT 'arena', arena_name, list_sort(list(DISTINCT arena_id))
FROM arenas GROUP BY arena_name HAVING count(DISTINCT arena_id) >= 2
"""

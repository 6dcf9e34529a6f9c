"""Models fitted on the loaded tables with Spark ML, scored on held-out seasons.

Both models train on every season but the latest ``holdout`` ones and report
fit quality per season, for the training and the held-out seasons alike, with
the fitted coefficients on every row. Features use only what was known before
tip-off, so the held-out scores are honest forecasts:

- **Win model**: the probability that the subject team wins, the home team,
  or the listed favourite at a neutral site. Features are the difference of
  the two teams' margin ratings from the previous season, and a home flag.
- **Total-points model**: the game's total points from both teams' latest
  daily stat values dated before the game (an as-of lookup), and the
  predicted possessions.

Fitting is distributed (L-BFGS over tree aggregates); the as-of lookup is a
union with the stat rows and a window per team and stat ordered by date, so
it never pairs a game with more than the one row it needs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.plans.reports import WIDE_NAMES

HOLDOUT_SEASONS = 1


def _split(df: DataFrame, holdout: int) -> tuple[DataFrame, DataFrame, list[int]]:
    seasons = sorted(r["season"] for r in df.select("season").distinct().collect())
    held = seasons[-holdout:] if len(seasons) > holdout else []
    return (df.where(~F.col("season").isin(*held)) if held else df,
            df.where(F.col("season").isin(*held)) if held else df.limit(0), held)


def win_model_fit(games: DataFrame, ratings: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    """Per season: games, log loss, Brier score and accuracy of the fitted win model."""
    subject = F.coalesce(F.col("home_team_id"), F.col("predicted_winner"))
    g = games.where(subject.isNotNull()).select(
        "season", subject.alias("team"),
        F.when(subject == F.col("winner_id"), F.col("loser_id")).otherwise(F.col("winner_id")).alias("opp"),
        (subject == F.col("winner_id")).cast("double").alias("label"),
        F.col("home_team_id").isNotNull().cast("double").alias("home"))
    prior = ratings.select((F.col("season") + 1).alias("season"), "team_id", "rating")
    g = (g.join(prior.withColumnRenamed("team_id", "team").withColumnRenamed("rating", "r_team"),
                ["season", "team"], "left")
         .join(prior.withColumnRenamed("team_id", "opp").withColumnRenamed("rating", "r_opp"),
               ["season", "opp"], "left")
         .where(F.col("r_team").isNotNull() & F.col("r_opp").isNotNull())
         .withColumn("rating_diff", F.col("r_team") - F.col("r_opp")))
    data = VectorAssembler(inputCols=["rating_diff", "home"], outputCol="features").transform(g)
    train, test, held = _split(data, holdout)
    model = LogisticRegression(maxIter=100, regParam=0.0).fit(train)
    scored = model.transform(train.unionByName(test)).withColumn(
        "p1", F.get(vector_to_array(F.col("probability")), 1))
    p = F.least(F.greatest(F.col("p1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    out = scored.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("p1") - F.col("label")) ** 2).alias("brier"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    coef = model.coefficients.toArray()
    return out.select(
        "season", (F.when(F.col("season").isin(*held), F.lit("holdout")).otherwise(F.lit("train"))
                   if held else F.lit("train")).alias("split"),
        "games", "log_loss", "brier", "accuracy",
        F.lit(float(model.intercept)).alias("intercept"), F.lit(float(coef[0])).alias("coef_rating_diff"),
        F.lit(float(coef[1])).alias("coef_home"))


def latest_stats_before(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Per game and side: each stat's latest value dated strictly before the game.

    A union of the game sides with the stat rows, ordered by date within each
    team and stat; the game row takes the last non-NULL value before it.
    Stat rows on the game's own date sort after the game.
    """
    sides = games.select("game_id", "game_date", F.col("winner_id").alias("team_id"), F.lit(1).alias("side")) \
        .unionByName(games.select("game_id", "game_date", F.col("loser_id").alias("team_id"), F.lit(2).alias("side")))
    names = list(WIDE_NAMES)
    per_stat = sides.withColumn("stat_name", F.explode(F.array(*[F.lit(n) for n in names])))
    events = per_stat.select("team_id", "stat_name", F.col("game_date").alias("d"), F.lit(0).alias("o"),
                             "game_id", "side", F.lit(None).cast("double").alias("v")).unionByName(
        stats.select("team_id", "stat_name", F.col("stat_date").alias("d"), F.lit(1).alias("o"),
                     F.lit(None).cast("string").alias("game_id"), F.lit(None).cast("int").alias("side"),
                     F.col("stat_value").alias("v")))
    w = Window.partitionBy("team_id", "stat_name").orderBy("d", "o").rowsBetween(Window.unboundedPreceding, -1)
    asof = events.withColumn("latest", F.last("v", ignorenulls=True).over(w)).where(F.col("o") == 0)
    return asof.groupBy("game_id", "side").pivot("stat_name", names).agg(F.first("latest")).select(
        "game_id", "side", *[F.col(f"`{k}`").alias(v) for k, v in WIDE_NAMES.items()])


def total_points_model(games: DataFrame, stats: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    """Per season: games, RMSE and mean absolute error of the fitted total-points model."""
    feats = latest_stats_before(games, stats).checkpoint()  # read for either side
    stat_cols = list(WIDE_NAMES.values())
    one = feats.where(F.col("side") == 1).select("game_id", *[F.col(c).alias(f"w_{c}") for c in stat_cols])
    two = feats.where(F.col("side") == 2).select("game_id", *[F.col(c).alias(f"l_{c}") for c in stat_cols])
    cols = [f"w_{c}" for c in stat_cols] + [f"l_{c}" for c in stat_cols] + ["predicted_possessions"]
    g = (games.select("game_id", "season", F.col("game_total").cast("double").alias("label"),
                      F.col("predicted_possessions").cast("double").alias("predicted_possessions"))
         .join(one, "game_id").join(two, "game_id").dropna(subset=cols + ["label"])).checkpoint()  # each pass of the fit reads them again
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(g)
    train, test, held = _split(data, holdout)
    model = LinearRegression(maxIter=100, regParam=0.0).fit(train)
    scored = model.transform(train.unionByName(test))
    err = F.col("prediction") - F.col("label")
    out = scored.groupBy("season").agg(F.count(F.lit(1)).alias("games"),
                                       F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))
    return out.select(
        "season", (F.when(F.col("season").isin(*held), F.lit("holdout")).otherwise(F.lit("train"))
                   if held else F.lit("train")).alias("split"),
        "games", "rmse", "mae", F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(model.coefficients[len(cols) - 1])).alias("coef_predicted_possessions"))

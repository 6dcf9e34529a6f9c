"""Team ratings: margins and efficiencies fitted to all games of a season, and sequential Elo.

A fit is a linear system with one unknown per team, whose matrix holds the
season's meetings. ``solve`` runs conjugate gradients on all systems at once. A
team's row carries its opponents, so each step is one pass in which every team
sends its value to them: a single shuffle of teams, not of games. Only a few
sums per system (step sizes and residual norms) reach the driver, and every
step ends in a reliable checkpoint.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conjugate gradients end in at most n steps for n teams in exact arithmetic;
# the bound only guards against a system that stops improving.
MAX_ITERATIONS = 2000


def _by_system(values: dict[int, float]) -> Column:
    """Each row's entry of a few values per system."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("system")]


def solve(rows: DataFrame, tolerance: float) -> DataFrame:
    """(system, team_id, x) with ``diagonal * x + sum of weight * x of the linked teams = b`` for every row.

    ``rows`` are (system, team_id, diagonal, links, b), ``links`` an array of (team_id,
    weight). Every system must be symmetric and have no negative eigenvalue; a
    singular one gives its smallest solution. A system is solved when its
    residual's norm is below ``tolerance`` times that of ``b``.
    """
    zero = F.lit(0.0)
    state = rows.select("system", "team_id", "diagonal", "links", zero.alias("x"), F.col("b").alias("r"), zero.alias("p"), zero.alias("s"))
    gamma: dict[int, float] = {}
    alpha: dict[int, float] = {}
    limit: dict[int, float] = {}
    for _ in range(MAX_ITERATIONS):
        own = state.select("system", "team_id", (F.col("diagonal") * F.col("r")).alias("part"), F.struct("diagonal", "links", "x", "r", "p", "s").alias("own"))
        sent = state.select("system", "r", F.explode("links").alias("link")).select("system", "link.team_id", (F.col("link.weight") * F.col("r")).alias("part"))
        state = own.unionByName(sent, allowMissingColumns=True).groupBy("system", "team_id").agg(
            F.sum("part").alias("w"), F.first("own", ignorenulls=True).alias("own")).select("system", "team_id", "w", "own.*").checkpoint()
        sums = {s: (rr, wr) for s, rr, wr in state.groupBy("system").agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("w") * F.col("r"))).collect()}
        limit = limit or {s: tolerance**2 * rr for s, (rr, _) in sums.items()}
        if all(rr <= limit[s] for s, (rr, _) in sums.items()):
            return state.select("system", "team_id", "x")
        beta = {s: rr / gamma.get(s, inf) if rr > limit[s] else 0.0 for s, (rr, _) in sums.items()}
        alpha = {s: rr / (wr - beta[s] * rr / alpha.get(s, inf)) if rr > limit[s] else 0.0 for s, (rr, wr) in sums.items()}
        gamma = {s: rr for s, (rr, _) in sums.items()}
        p, s = (F.col(new) + _by_system(beta) * F.col(old) for new, old in (("r", "p"), ("w", "s")))
        state = state.withColumns({"p": p, "s": s}).withColumns({"x": F.col("x") + _by_system(alpha) * F.col("p"), "r": F.col("r") - _by_system(alpha) * F.col("s")})
    raise RuntimeError(f"ratings did not converge in {MAX_ITERATIONS} steps")


def margin_ratings(games: DataFrame) -> DataFrame:
    """``(team_id, season, rating, games)``: ratings whose differences best explain the season's margins.

    They minimise the sum of ``(margin - (rating of winner - rating of loser))²`` and
    average zero within every group of teams connected by games.
    """
    margin = (F.col("winner_score") - F.col("loser_score")).cast("double")
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("winner_id").alias("team_id"), F.col("loser_id").alias("opponent_id"), margin.alias("margin")),
        F.struct(F.col("loser_id").alias("team_id"), F.col("winner_id").alias("opponent_id"), (-margin).alias("margin")))))
    met = sides.groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("met"), F.sum("margin").alias("margin"))
    teams = met.groupBy("season", "team_id").agg(
        F.sum("met").alias("games"), F.sum("margin").alias("b"),
        F.collect_list(F.struct(F.col("opponent_id").alias("team_id"), (-F.col("met")).cast("double").alias("weight"))).alias("links")).checkpoint()
    found = solve(teams.select(F.col("season").alias("system"), "team_id", F.col("games").cast("double").alias("diagonal"), "links", "b"), 1e-9)
    return teams.select("season", "team_id", "games").join(found.withColumnRenamed("system", "season"), ["season", "team_id"]).select(
        "team_id", "season", F.col("x").alias("rating"), "games")


def adjusted_efficiency(games: DataFrame) -> DataFrame:
    """``(team_id, season, games, off_eff, def_eff, net_eff)``: points per 100 possessions, adjusted for opponents.

    A game gives each team a rate. With the season's mean rate M, a rate is explained
    as M + attack of the scoring team + defence of the other; both minimise the
    squared errors plus their own squares, which draws teams with few games to
    the mean. Both rates of a game share its possessions, so the sum and the
    difference of attack and defence are two separate systems. Games without
    possessions, and those of a team against itself, are left out.
    """
    def rate(points: str) -> Column:
        return 100 * F.col(points) / F.col("actual_possessions")

    def side(team: str, other: str, scored: str, allowed: str) -> Column:
        return F.struct(F.col(team).alias("team_id"), F.col(other).alias("opponent_id"), rate(scored).alias("scored"), rate(allowed).alias("allowed"))

    sides = games.where("actual_possessions > 0 and winner_id <> loser_id").select("season", F.inline(F.array(
        side("winner_id", "loser_id", "winner_score", "loser_score"), side("loser_id", "winner_id", "loser_score", "winner_score"))))
    met = sides.groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("met"), F.sum("scored").alias("scored"), F.sum("allowed").alias("allowed")).checkpoint()
    means = met.groupBy("season").agg((F.sum("scored") / F.sum("met")).alias("mean"))
    teams = met.groupBy("season", "team_id").agg(
        F.sum("met").alias("games"), F.sum("scored").alias("scored"), F.sum("allowed").alias("allowed"),
        F.collect_list(F.struct(F.col("opponent_id").alias("team_id"), F.col("met").cast("double").alias("weight"))).alias("links")).join(F.broadcast(means), "season").checkpoint()

    def system(sign: int, b: Column) -> Column:
        """The system of attack + defence (sign 1) or attack - defence (sign -1); even and odd numbers tell them apart."""
        links = F.transform("links", lambda link: F.struct(link["team_id"].alias("team_id"), (sign * link["weight"]).alias("weight")))
        return F.struct((2 * F.col("season") + int(sign > 0)).alias("system"), (F.col("games") + 1.0).alias("diagonal"), links.alias("links"), b.alias("b"))

    total, net = F.col("scored") + F.col("allowed") - 2 * F.col("games") * F.col("mean"), F.col("scored") - F.col("allowed")
    found = solve(teams.select("team_id", F.inline(F.array(system(1, total), system(-1, net)))), 1e-12)
    found = found.groupBy(F.floor(F.col("system") / 2).cast("int").alias("season"), "team_id").agg(
        F.sum(F.when(F.col("system") % 2 != 0, F.col("x"))).alias("total"), F.sum(F.when(F.col("system") % 2 == 0, F.col("x"))).alias("net"))
    return teams.join(found, ["season", "team_id"]).select(
        "team_id", "season", "games", (F.col("mean") + (F.col("total") + F.col("net")) / 2).alias("off_eff"),
        (F.col("mean") + (F.col("total") - F.col("net")) / 2).alias("def_eff"), F.col("net").alias("net_eff"))


# Elo: every team starts each season at this rating; a game moves the winner
# up and the loser down by K × (1 − expected score of the winner).
ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0
ELO_EXACT = 1e-9  # a further sweep that moves no rating by more than this is the last


def _elo_after(rating: Column, game: Column, team: Column) -> Column:
    """A team's rating after a game; a game against itself leaves it as it is."""
    expected = 1 / (1 + F.pow(F.lit(10.0), (game["theirs"] - rating) / ELO_SCALE))
    return rating + F.when(game["other_id"] != team, ELO_K * (game["won"].cast("double") - expected)).otherwise(0.0)


def elo_ratings(games: DataFrame) -> DataFrame:
    """``(team_id, season, elo, games)``: each team's Elo after its last game of the season.

    Games count in order of date, then game id. A team's season is a short sequence
    once its opponents' ratings before each game are known. So every sweep runs
    all teams' seasons with the opponents' ratings of the sweep before, then each
    team sends its new ratings to its opponents. The first n games of any chain
    are exact after n sweeps, and as one game moves a rating little, about a dozen
    sweeps settle all of them. A task holds single teams' seasons, never a league.
    """
    def game(other: Column, won: Column, theirs: Column, mine: Column) -> Column:
        """A game as one side sees it: the opponent, its rating before the game, and the own one of the sweep before."""
        return F.struct(other.alias("other_id"), won.alias("won"), theirs.alias("theirs"), mine.alias("mine"))

    start = F.lit(ELO_START)
    sides = games.select("season", "game_date", "game_id", F.inline(F.array(
        F.struct(F.col("winner_id").alias("team_id"), game(F.col("loser_id"), F.lit(True), start, start).alias("game")),
        F.struct(F.col("loser_id").alias("team_id"), game(F.col("winner_id"), F.lit(False), start, start).alias("game")))))
    first = F.struct(start.alias("elo"), F.array().cast("array<double>").alias("before"))
    while True:
        season = F.array_sort(F.collect_list(F.struct("game_date", "game_id", "game.*")))
        run = F.aggregate("games", first, lambda so_far, g: F.struct(
            _elo_after(so_far["elo"], g, F.col("team_id")).alias("elo"), F.array_append(so_far["before"], so_far["elo"]).alias("before")))
        teams = sides.groupBy("season", "team_id").agg(season.alias("games")).withColumn("run", run).checkpoint()
        played = teams.select("season", "team_id", F.inline(F.arrays_zip("games", F.col("run.before").alias("before")))).select("season", "team_id", "games.*", "before")
        moved = played.agg(F.max(F.abs(F.col("before") - F.col("mine")))).first()[0]
        if moved is None or moved <= ELO_EXACT:
            return teams.select("team_id", "season", F.col("run.elo").alias("elo"), F.size("games").cast("long").alias("games"))
        sides = played.select("season", "game_date", "game_id", F.col("other_id").alias("team_id"),
                              game(F.col("team_id"), ~F.col("won"), F.col("before"), F.col("theirs")).alias("game"))

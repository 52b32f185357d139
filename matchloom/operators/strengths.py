"""Player strengths under the Bradley-Terry model, in which a beats b with probability a / (a + b).

The log-strengths, ``skill``, minimise the log loss over all decisive games plus an L2 penalty of half their
sum of squares. They are fitted with vector-free L-BFGS (Chen, Wang and Zhou, 2014): every vector is sharded
by member and only dot products are collected to the driver, so the model can be of any size.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from matchloom.operators.members import MEMBER_PAIR, head_to_head
from matchloom.operators.tiles import Grid, route_messages, build_tiles
from matchloom.scratch import keeps_only_result, materialize, materialize_with_metrics

_LBFGS_HISTORY_SIZE = 3
_MAX_PASSES = 1000

# Checkpoint the shards at this interval to truncate the lineage and limit recomputation after executor loss.
_PASSES_PER_SAVE = 32

# Curvatures only scale the steps. Once no estimated skill update exceeds this, they barely change and are reused.
_NEAR_CONVERGENCE_THRESHOLD = 0.01

_MEMBERS_PER_ROW = 4096


@dataclass(frozen=True)
class _OptimizerState:
    """Cached member shards and their aggregated statistics at one L-BFGS iterate.

    Each shard holds ``skill`` and the loss's gradient (``slope``) and Hessian diagonal (``curvature``). ``s`` holds
    the latest skill updates, newest first, and ``y`` the corresponding gradient differences. ``routes`` maps each
    tile to the indices of the members it needs.
    """

    shards: RDD
    n_steps: int
    totals: dict[str, float]


@keeps_only_result
def fit_strengths(games: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Fit the model and return ``n_games``, ``n_wins`` and ``strength`` for each member with a decisive game.

    The fit converges when no gradient component exceeds ``tolerance`` in magnitude, which also bounds each skill's error.
    """
    decisive = head_to_head(games.filter("lo_won OR hi_won")).select(
        *MEMBER_PAIR, "n_games", "lo_wins"
    )
    scores, metrics = materialize_with_metrics(decisive, n="count(*)")
    spark = games.sparkSession
    grid = Grid.for_scores(scores, metrics["n"])
    with ExitStack() as stack:

        def cache(rdd: RDD) -> RDD:
            stack.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        tiles = cache(build_tiles(scores, grid))
        state, step_size = _summarize(cache(_initialize_shards(tiles, grid)), 0), 1.0
        for iteration in range(1, _MAX_PASSES + 1):
            if state.totals["steepest"] <= tolerance:
                return _materialize_strengths(spark, state.shards)
            shards = _take_step(tiles, state, step_size)
            trial = _summarize(
                cache(shards), min(state.n_steps + 1, _LBFGS_HISTORY_SIZE)
            )
            state, stale, step_size = (
                (trial, state, 1.0)
                if _has_sufficient_decrease(state, trial)
                else (state, trial, step_size / 4)
            )
            stale.shards.unpersist()
            if iteration % _PASSES_PER_SAVE == 0:
                state, stale = (
                    _OptimizerState(
                        cache(_checkpoint_shards(spark, state.shards)),
                        state.n_steps,
                        state.totals,
                    ),
                    state,
                )
                stale.shards.unpersist()
    raise ArithmeticError(f"The strengths did not settle within {_MAX_PASSES} passes")


def _initialize_shards(tiles: RDD, grid: Grid) -> RDD:
    """Build the initial shards, with every member's skill set to zero."""

    def count_results(records: Iterable[dict]) -> Iterator[tuple]:
        chunks = iter(records)
        if header := next(chunks, None):
            games, wins = np.zeros((2, len(header["ids"])), np.int64)
            for chunk in chunks:
                n_games, lo_wins = (
                    chunk[name].astype(np.int64) for name in ("n_games", "lo_wins")
                )
                for side, side_wins in (("lo", lo_wins), ("hi", n_games - lo_wins)):
                    np.add.at(games, chunk[side], n_games)
                    np.add.at(wins, chunk[side], side_wins)
            for shard_id, span in header["spans"].items():
                yield shard_id, (
                    header["tile"],
                    header["ids"][span],
                    games[span],
                    wins[span],
                )

    def build_shard(messages: Iterable[tuple]) -> Iterator[dict]:
        if counts := [payload for _, payload in messages]:
            ids = np.unique(
                np.concatenate([member_ids for _, member_ids, _, _ in counts])
            )
            routes = {}
            n_games, n_wins = np.zeros((2, len(ids)), np.int64)
            for tile_id, member_ids, games, wins in counts:
                routes[tile_id] = np.searchsorted(ids, member_ids).astype(np.int32)
                n_games[routes[tile_id]] += games
                n_wins[routes[tile_id]] += wins
            yield {
                "ids": ids,
                "n_games": n_games,
                "n_wins": n_wins,
                "routes": routes,
                "s": [],
                "y": [],
            } | {
                "skill": np.zeros(len(ids)),
                "slope": n_games / 2 - n_wins,
                "curvature": 1 + n_games / 4,
                "loss": n_wins.sum() * math.log(2),
            }

    return (
        tiles.mapPartitions(count_results)
        .partitionBy(grid.n_shards)
        .mapPartitions(build_shard, preservesPartitioning=True)
    )


def _take_step(tiles: RDD, state: _OptimizerState, step_size: float) -> RDD:
    """Step along the search direction and evaluate the loss at the new point, in one pass over the scores."""
    direction = _compute_search_direction(state)
    update_curvature = state.totals["furthest"] > _NEAR_CONVERGENCE_THRESHOLD

    def send_skills(shard_id: int, shards: Iterable[dict]) -> Iterator[tuple]:
        for shard in shards:
            skill = shard["skill"] + step_size * direction(shard)
            yield from (
                (tile_id, (shard_id, skill[indices]))
                for tile_id, indices in shard["routes"].items()
            )

    def evaluate_tile(records: list[dict], skills: dict) -> Iterator[tuple]:
        header, *chunks = records
        gradient, variance, loss = _compute_tile_loss_terms(
            chunks, np.concatenate([skills[shard_id] for shard_id in header["spans"]])
        )
        for shard_id, span in header["spans"].items():
            curvature = variance[span].astype(np.float32) if update_curvature else 0.0
            yield shard_id, (
                header["tile"],
                (gradient[span], curvature, loss / len(skills)),
            )

    def update_shard(records: list[dict], terms_by_tile: dict) -> Iterator[dict]:
        [shard] = records
        step = step_size * direction(shard)
        skill = shard["skill"] + step
        gradient = skill.copy()
        curvature = np.ones(len(skill))
        loss = np.square(skill).sum() / 2
        for tile_id, indices in sorted(shard["routes"].items()):
            tile_gradient, tile_curvature, tile_loss = terms_by_tile[tile_id]
            gradient[indices] += tile_gradient
            curvature[indices] += tile_curvature
            loss += tile_loss
        yield shard | {
            "skill": skill,
            "slope": gradient,
            "curvature": curvature if update_curvature else shard["curvature"],
            "loss": loss,
            "s": [step, *shard["s"]][:_LBFGS_HISTORY_SIZE],
            "y": [gradient - shard["slope"], *shard["y"]][:_LBFGS_HISTORY_SIZE],
        }

    return route_messages(
        route_messages(
            state.shards.mapPartitionsWithIndex(send_skills), tiles, evaluate_tile
        ),
        state.shards,
        update_shard,
    )


def _compute_tile_loss_terms(
    chunks: list[dict], skill: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute one tile's contribution to the gradient, the Hessian diagonal and the loss."""
    (gradient, variance), loss = np.zeros((2, len(skill))), 0.0
    for chunk in chunks:
        lo, hi, n_games, lo_wins = (
            chunk[name].astype(np.int64) for name in ("lo", "hi", "n_games", "lo_wins")
        )
        logit = skill[lo] - skill[hi]
        odds = np.exp(-np.abs(logit))
        win_prob = np.where(logit > 0, 1, odds) / (1 + odds)
        residual = n_games * win_prob - lo_wins
        pair_variance = n_games * win_prob * (1 - win_prob)
        loss += (
            n_games * (np.maximum(logit, 0) + np.log1p(odds)) - lo_wins * logit
        ).sum()
        for indices, signed_residual in ((lo, residual), (hi, -residual)):
            np.add.at(gradient, indices, signed_residual)
            np.add.at(variance, indices, pair_variance)
    return gradient, variance, loss


def _summarize(shards: RDD, n_steps: int) -> _OptimizerState:
    def compute_stats(shard: dict) -> tuple[dict, dict]:
        s, y, gradient, curvature = (
            shard[name] for name in ("s", "y", "slope", "curvature")
        )
        sums = {
            "n": len(gradient),
            "loss": shard["loss"],
            "g_sum": (gradient / curvature).sum(),
        }
        for i in range(n_steps):
            scaled_y = y[i] / curvature
            sums |= {
                f"y_sum{i}": scaled_y.sum(),
                f"sg{i}": (s[i] * gradient).sum(),
                f"yg{i}": (scaled_y * gradient).sum(),
            }
            for j in range(i + 1):
                sums |= {
                    f"sy{i}{j}": (s[i] * y[j]).sum(),
                    f"yy{i}{j}": (scaled_y * y[j]).sum(),
                }
        return sums, {
            "steepest": np.abs(gradient).max(),
            "furthest": np.abs(gradient / curvature).max(),
        }

    def merge_stats(
        left: tuple[dict, dict], right: tuple[dict, dict]
    ) -> tuple[dict, dict]:
        sums = {
            name: left[0].get(name, 0) + right[0].get(name, 0)
            for name in left[0] | right[0]
        }
        return sums, {
            name: np.maximum(value, right[1][name]) for name, value in left[1].items()
        }

    sums, maxima = shards.map(compute_stats).fold(
        ({}, {"steepest": 0.0, "furthest": 0.0}), merge_stats
    )
    return _OptimizerState(shards, n_steps, sums | maxima)


def _compute_search_direction(state: _OptimizerState) -> Callable[[dict], np.ndarray]:
    """Return a function that computes the L-BFGS search direction for a shard.

    The two-loop recursion runs on the weights of the history vectors. Games only identify differences in skill,
    so the optimal skills have zero mean. Holding the mean fixed removes the slowest-converging direction.
    """
    history_indices = range(state.n_steps)
    totals = state.totals
    y_weights = s_weights = ()
    if state.n_steps:
        sy = np.array(
            [
                [totals.get(f"sy{i}{j}", 0.0) for j in history_indices]
                for i in history_indices
            ]
        )
        yy = np.array(
            [
                [totals[f"yy{max(i, j)}{min(i, j)}"] for j in history_indices]
                for i in history_indices
            ]
        )
        sg, yg = (
            np.array([totals[f"{product}{i}"] for i in history_indices])
            for product in ("sg", "yg")
        )
        y_weights = np.linalg.solve(sy, sg)
        s_weights = np.linalg.solve(sy.T, np.diag(sy) * y_weights - yg + yy @ y_weights)
    mean = (
        sum(y_weights[i] * totals[f"y_sum{i}"] for i in history_indices)
        - totals["g_sum"]
    ) / totals["n"]

    def compute_direction(shard: dict) -> np.ndarray:
        gradient = shard["slope"] - sum(
            weight * y for weight, y in zip(y_weights, shard["y"])
        )
        return (
            -gradient / shard["curvature"]
            - sum(weight * s for weight, s in zip(s_weights, shard["s"]))
            - mean
        )

    return compute_direction


def _has_sufficient_decrease(state: _OptimizerState, trial: _OptimizerState) -> bool:
    """Check the Armijo condition. A loss change within rounding error is estimated from the directional derivatives."""
    end_slope = trial.totals["sg0"]
    start_slope = end_slope - trial.totals["sy00"]
    loss_change = trial.totals["loss"] - state.totals["loss"]
    if abs(loss_change) <= 1e-10 * state.totals["loss"]:
        loss_change = (start_slope + end_slope) / 2
    return loss_change <= 1e-4 * start_slope


def _checkpoint_shards(spark: SparkSession, shards: RDD) -> RDD:
    """Write the shards to shared storage and read them back with the same partitioning."""
    rows = shards.mapPartitionsWithIndex(
        lambda shard_id, records: ((shard_id, pickle.dumps(shard)) for shard in records)
    )
    checkpoint = materialize(spark.createDataFrame(rows, "number int, shard binary"))
    partitioned = checkpoint.rdd.partitionBy(shards.getNumPartitions())
    return partitioned.map(lambda row: pickle.loads(row[1]), preservesPartitioning=True)


def _materialize_strengths(spark: SparkSession, shards: RDD) -> DataFrame:
    """Materialize one row per member while the shards are still cached."""

    def iter_batches(shard: dict) -> Iterator[list]:
        columns = [shard["ids"], shard["n_games"], shard["n_wins"], shard["skill"]]
        for start in range(0, len(shard["ids"]), _MEMBERS_PER_ROW):
            yield [
                column[start : start + _MEMBERS_PER_ROW].tolist() for column in columns
            ]

    schema = "member_id array<bigint>, n_games array<bigint>, n_wins array<bigint>, skill array<double>"
    packed = spark.createDataFrame(
        shards.flatMap(iter_batches), schema, verifySchema=False
    )
    members = packed.selectExpr("inline(arrays_zip(member_id, n_games, n_wins, skill))")
    return materialize(
        members.selectExpr("member_id", "n_games", "n_wins", "exp(skill) AS strength")
    )

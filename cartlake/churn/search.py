"""Seeded random search for the boosting hyperparameters that maximise validation F1."""

import hashlib
import logging
import math
import random
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.churn.boosting import BoostingParams, fit_boosted_trees
from cartlake.churn.scoring import as_predictions, score
from cartlake.defaults import SEED
from cartlake.monitoring.predictions import f1_score
from cartlake.runtime import map_concurrently, create_small_dataframe
from cartlake.storage.folders import partition_folder, partition_values, touch

log = logging.getLogger(__name__)

_TRIALS_SCHEMA = (
    "trial int, n_estimators int, max_depth int, learning_rate double, subsample double, "
    "colsample double, min_child_weight int, val_f1 double, is_best boolean"
)


@dataclass(frozen=True)
class SearchSpace:
    """The number of trials and the inclusive range of each hyperparameter."""

    trials: int = 30
    n_estimators: tuple[int, int] = (100, 500)
    max_depth: tuple[int, int] = (3, 8)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample: tuple[float, float] = (0.6, 1.0)
    min_child_weight: tuple[int, int] = (1, 10)

    def candidates(self, seed: int = SEED) -> list[BoostingParams]:
        """Generate candidates: the smallest model without subsampling, then random ones by cost.

        Fitting takes one pass per tree and depth level. Cheaper models come first, so a larger
        one is selected only if it scores strictly higher.
        """
        rng = random.Random(seed)
        cheapest_candidate = BoostingParams(
            n_estimators=min(self.n_estimators),
            max_depth=min(self.max_depth),
            learning_rate=math.sqrt(math.prod(self.learning_rate)),
            subsample=max(self.subsample),
            colsample=max(self.colsample),
            min_child_weight=min(self.min_child_weight),
        )
        random_candidates = [
            BoostingParams(
                n_estimators=rng.randint(*self.n_estimators),
                max_depth=rng.randint(*self.max_depth),
                learning_rate=math.exp(rng.uniform(*map(math.log, self.learning_rate))),
                subsample=rng.uniform(*self.subsample),
                colsample=rng.uniform(*self.colsample),
                min_child_weight=rng.randint(*self.min_child_weight),
            )
            for _ in range(self.trials - 1)
        ]
        return [
            cheapest_candidate,
            *sorted(
                random_candidates,
                key=lambda params: params.n_estimators * params.max_depth,
            ),
        ]


@dataclass(frozen=True)
class SearchResult:
    """The evaluated hyperparameters, in trial order, and their validation F1 scores."""

    tried: list[BoostingParams]
    scores: list[float]

    @property
    def best(self) -> BoostingParams:
        """The highest-scoring hyperparameters. Ties go to the earliest trial."""
        return self.tried[self._winner()]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per trial."""
        rows = [
            (index + 1, *astuple(params), self.scores[index], index == self._winner())
            for index, params in enumerate(self.tried)
        ]
        return create_small_dataframe(spark, rows, _TRIALS_SCHEMA)

    def _winner(self) -> int:
        return self.scores.index(max(self.scores))


def search_parameters(
    train_df: DataFrame,
    val_df: DataFrame,
    space: SearchSpace,
    seed: int = SEED,
    progress_folder: str | None = None,
) -> SearchResult:
    """Fit each candidate on ``train_df`` and evaluate on ``val_df``, stopping early at F1 = 1.

    Spark's built-in tuners re-split their input, which would leak synthetic rows into validation.
    The cheapest trial runs alone first, in case it scores perfectly; the rest run concurrently in
    a pool. Each score is checkpointed to ``progress_folder`` immediately, so a search with the
    same data and candidates can resume from it.
    """
    spark = train_df.sparkSession
    candidates = space.candidates(seed)
    checkpoint_dir = (
        progress_folder
        and f"{progress_folder}/{_compute_search_id(train_df, val_df, candidates, seed)}"
    )
    completed_trials = (
        partition_values(spark, checkpoint_dir, "trial") if checkpoint_dir else []
    )
    scores = {
        int(trial): float(f1)
        for trial, f1 in (name.split("_") for name in completed_trials)
    }

    def run_trial(trial: int) -> None:
        if trial in scores or any(
            scores.get(prior_trial) == 1 for prior_trial in range(trial)
        ):
            return
        model = fit_boosted_trees(train_df, candidates[trial], seed)
        scores[trial] = f1 = f1_score(as_predictions(score(model, val_df)))
        log.info("Validation F1 %.4f with %s", f1, candidates[trial])
        if checkpoint_dir:
            touch(spark, partition_folder(checkpoint_dir, "trial", f"{trial}_{f1!r}"))

    run_trial(0)
    map_concurrently(spark, run_trial, range(1, len(candidates)))
    num_trials = min(
        (trial + 1 for trial, f1 in scores.items() if f1 == 1), default=len(candidates)
    )
    return SearchResult(
        candidates[:num_trials], [scores[trial] for trial in range(num_trials)]
    )


def _compute_search_id(
    train_df: DataFrame, val_df: DataFrame, candidates: list, seed: int
) -> str:
    """Hash every input that affects the scores, so stale checkpoints are never reused."""
    checksums = [
        df.selectExpr("sum(decimal(hash(*)))").first()[0] for df in (train_df, val_df)
    ]
    inputs = (checksums, train_df.rdd.getNumPartitions(), candidates, seed)
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]

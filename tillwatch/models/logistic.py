"""Class-balanced logistic regression with an L2 penalty, fitted by Newton's method.

With a few dozen features the Hessian is tiny, so each pass over the data can aggregate it along with
the gradient. Newton's method then needs about a dozen passes where MLlib's L-BFGS needs well over
a hundred on these long-tailed features. It also converges to the exact optimum, so the model does not
depend on how the data was partitioned.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from tillwatch.models.preparation import FeaturePreprocessor
from tillwatch.models.training import TrainingSet
from tillwatch.sources import files
from tillwatch.sources.scratch import cached, create_local_dataframe

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# The fit has converged when a full Newton step would reduce the objective by less than this fraction.
TOLERANCE = 1e-12

# Each pass evaluates these multiples of the Newton step, so the line search needs no extra pass.
_STEP_SIZES = np.array([2.0, 1.0, 0.25])
_MODEL_FILE = "logistic.json"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: coefficients on the standardized scale and the final objective value."""

    preparation: FeaturePreprocessor
    intercept: float
    coefficients: list[float]
    objective: float
    train_rows: int
    iterations: int
    converged: bool

    @classmethod
    def fit(
        cls, training_set: TrainingSet, max_iterations: int = MAX_ITERATIONS
    ) -> LogisticModel:
        """Minimize the weighted log loss plus half the squared coefficients; the intercept is not penalized."""
        preprocessor = training_set.preparation
        design_df = training_set.rows.select(
            training_set.weight.alias("weight"),
            col("isfraud").cast("double"),
            lit(1.0).alias("intercept"),
            *preprocessor.standardized(),
        )
        with cached(design_df):
            params, objective, iterations, converged = _minimize_objective(
                design_df, len(preprocessor.features) + 1, max_iterations
            )
        if converged:
            log.info("the logistic fit converged after %d iterations", iterations)
        else:
            log.warning(
                "the logistic fit did not converge within %d iterations", iterations
            )
        intercept, *coefficients = params.tolist()
        return cls(
            preprocessor,
            intercept,
            coefficients,
            objective,
            training_set.row_count,
            iterations,
            converged,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability`` as a native column expression, which also works on streaming DataFrames."""
        products = (
            value * weight
            for value, weight in zip(self.preparation.standardized(), self.coefficients)
        )
        return df.withColumn(
            "predicted_probability", 1 / (1 + exp(-sum(products, lit(self.intercept))))
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per coefficient, including the intercept."""
        coefficients_by_term = {
            "intercept": self.intercept,
            **dict(zip(self.preparation.features, self.coefficients)),
        }
        records = [
            {
                "term": term,
                "coefficient": value,
                "train_rows": self.train_rows,
                "objective": self.objective,
            }
            for term, value in coefficients_by_term.items()
        ]
        return create_local_dataframe(
            spark,
            records,
            "term string, coefficient double, train_rows bigint, objective double",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.preparation.save(spark, folder)
        model_state = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "preparation"
        }
        files.write_text(
            spark, f"{folder}/{_MODEL_FILE}", json.dumps(model_state, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        return cls(
            FeaturePreprocessor.load(spark, folder),
            **json.loads(files.read_bytes(spark, f"{folder}/{_MODEL_FILE}")),
        )


@dataclass(frozen=True)
class _ObjectiveEvaluation:
    terms: np.ndarray
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray


def _minimize_objective(
    design_df: DataFrame, num_params: int, max_iterations: int
) -> tuple[np.ndarray, float, int, bool]:
    (current,) = _evaluate_objective(design_df, np.zeros((1, num_params)))
    step_scale = 1.0
    for iteration in range(max_iterations):
        step = -np.linalg.lstsq(current.curvature, current.gradient)[0]
        if -current.gradient @ step / 2 <= TOLERANCE * current.objective:
            return current.terms + step, current.objective, iteration, True
        trials = _evaluate_objective(
            design_df, current.terms + np.outer(step_scale * _STEP_SIZES, step)
        )
        best = min(trials, key=lambda trial: trial.objective)
        if best.objective < current.objective:
            current, step_scale = best, 1.0
        elif (step_scale := step_scale / 32) < np.finfo(float).eps:
            return current.terms, current.objective, iteration + 1, False
    return current.terms, current.objective, max_iterations, False


def _evaluate_objective(
    design_df: DataFrame, candidates: np.ndarray
) -> list[_ObjectiveEvaluation]:
    """Compute the objective, gradient and Hessian for each candidate parameter vector in a single Spark pass."""
    num_candidates, num_params = candidates.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_candidates, 1 + num_params + num_params * num_params))
        for batch in batches:
            columns = np.stack([column.to_numpy() for column in batch.columns])
            weights = columns[0]
            signs = 2 * columns[1] - 1
            inputs = columns[2:]
            for candidate_sums, margins in zip(sums, candidates @ inputs * signs):
                losses = np.logaddexp(0, -margins)
                error_probs = -np.expm1(-losses)
                hessian = (
                    inputs * (weights * error_probs * (1 - error_probs))
                ) @ inputs.T
                candidate_sums += np.concatenate(
                    [
                        [weights @ losses],
                        -inputs @ (weights * error_probs * signs),
                        hessian.ravel(),
                    ]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    cell_totals = (
        design_df.mapInArrow(compute_partial_sums, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    )
    sums = np.array([value for _, value in sorted(cell_totals)]).reshape(
        num_candidates, -1
    )
    penalty_mask = np.minimum(np.arange(num_params), 1)
    return [
        _ObjectiveEvaluation(
            params,
            objective=float(candidate_sums[0] + penalty_mask @ params**2 / 2),
            gradient=candidate_sums[1 : 1 + num_params] + penalty_mask * params,
            curvature=candidate_sums[1 + num_params :].reshape(num_params, num_params)
            + np.diag(penalty_mask),
        )
        for params, candidate_sums in zip(candidates, sums)
    ]

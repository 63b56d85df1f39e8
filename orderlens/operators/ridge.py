"""Batched ridge regression that fits one small model per row of a moments table.

Fitting one MLlib model per series would cost a Spark job per series. Here a standard aggregation
reduces each series to its sums and sums of products, and the normal equations are solved with
column expressions, so millions of models are fitted in a single stage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Matrix = Sequence[Sequence[float]]


def _matrix_entry_name(row: int, column: int) -> str:
    """Return the column name for an upper-triangle entry of the normal equations.

    The last matrix column corresponds to the target.
    """
    return f"_ridge_{row}_{column}"


def _sum_column_name(index: int) -> str:
    return f"_ridge_sum_{index}"


def _weight(index: int) -> str:
    return f"_ridge_weight_{index}"


def moments(
    features: Sequence[str], target_col: str, is_training_col: str
) -> dict[str, Column]:
    """Build the aggregates that `solve_ridge` expects, over rows where `is_training_col` is true.

    They work in `groupBy().agg()` as well as over a window, and are exact for count data.
    """
    value_exprs = [
        f"if({is_training_col}, double({name}), 0D)" for name in (*features, target_col)
    ]
    agg_exprs = {"fitted_rows": f"count_if({is_training_col})"}
    agg_exprs |= {
        _sum_column_name(i): f"sum({expr})" for i, expr in enumerate(value_exprs)
    }
    agg_exprs |= {
        _matrix_entry_name(i, j): f"sum({value_exprs[i]} * {value_exprs[j]})"
        for i in range(len(features))
        for j in range(i, len(value_exprs))
    }
    return {name: F.expr(expr) for name, expr in agg_exprs.items()}


def _solution_steps(penalty: Matrix) -> Iterator[dict[str, str]]:
    """Yield SQL for centring and regularisation, forward elimination, and back substitution."""
    num_features = len(penalty)
    yield {
        _matrix_entry_name(
            i, j
        ): f"{_matrix_entry_name(i, j)} - try_divide({_sum_column_name(i)} * {_sum_column_name(j)}, fitted_rows)"
        + (f" + {float(penalty[i][j])!r}D" if j < num_features else "")
        for i in range(num_features)
        for j in range(i, num_features + 1)
    }
    for k in range(num_features - 1):
        yield {
            _matrix_entry_name(
                i, j
            ): f"{_matrix_entry_name(i, j)} - {_matrix_entry_name(k, i)} * try_divide({_matrix_entry_name(k, j)}, {_matrix_entry_name(k, k)})"
            for i in range(k + 1, num_features)
            for j in range(i, num_features + 1)
        }
    for i in reversed(range(num_features)):
        solved_terms = "".join(
            f" - {_matrix_entry_name(i, j)} * {_weight(j)}"
            for j in range(i + 1, num_features)
        )
        yield {
            _weight(
                i
            ): f"try_divide({_matrix_entry_name(i, num_features)}{solved_terms}, {_matrix_entry_name(i, i)})"
        }


def solve_ridge(df: DataFrame, penalty: Matrix) -> DataFrame:
    """Replace the `moments` in each row with a fitted `intercept` and an array of `weights`.

    They minimise the sum of squared errors plus w' P w, where P is the positive definite matrix
    `penalty`; the intercept is not penalised. Gaussian elimination needs no pivoting for such a
    system.
    """
    passthrough_cols = [name for name in df.columns if not name.startswith("_ridge_")]
    for step in _solution_steps(penalty):
        df = df.withColumns({name: F.expr(expr) for name, expr in step.items()})
    feature_indices = range(len(penalty))
    residual_sum = _sum_column_name(len(penalty)) + "".join(
        f" - {_sum_column_name(i)} * {_weight(i)}" for i in feature_indices
    )
    intercept = F.expr(f"try_divide({residual_sum}, fitted_rows)").alias("intercept")
    return df.select(
        *passthrough_cols,
        intercept,
        F.array(*map(_weight, feature_indices)).alias("weights"),
    )

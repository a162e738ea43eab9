"""Ridge regression over an unbounded token vocabulary, using join-based conjugate gradient.

The model is a DataFrame with one coefficient per token, so vocabulary size is not limited. Each
iteration needs a single pass over the examples (Chronopoulos and Gear, 1989).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import skew_join
from jobloom.session import materialize


def fit_token_effects(
    example_tokens: DataFrame,
    penalty: float,
    tolerance: float = 0.02,
    max_iterations: int = 40,
) -> DataFrame:
    """Fit an ``effect`` per ``token`` so that each example's summed effects approximate its target.

    ``example_tokens`` must be materialized, with one row per ``example`` and ``token`` holding the
    example's ``target``. Stops when the gradient norm is ``tolerance`` times its initial value.
    """
    model = example_tokens.groupBy("token").agg(
        F.expr(f"count(*) + {penalty}D AS scale"), F.expr("sum(target) AS residual")
    )
    model = materialize(
        model.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS image")
    )
    initial_sq_norm = prev_sq_norm = step_size = None
    for _ in range(max_iterations):
        model = materialize(_with_response(model, example_tokens, penalty))
        sq_norm, curvature = model.selectExpr(
            "sum(residual * trial)", "sum(response * trial)"
        ).first()
        initial_sq_norm = initial_sq_norm or sq_norm
        if not sq_norm or sq_norm <= tolerance**2 * initial_sq_norm:
            break
        beta = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        step_size = sq_norm / (
            curvature - (beta * sq_norm / step_size if prev_sq_norm else 0.0)
        )
        direction = F.col("trial") + beta * F.col("direction")
        direction_matvec = F.col("response") + beta * F.col("image")
        model = model.withColumns(
            {
                "direction": direction,
                "image": direction_matvec,
                "effect": F.col("effect") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_matvec,
            }
        )
        prev_sq_norm = sq_norm
    return model.select("token", "effect")


def _with_response(
    model: DataFrame, example_tokens: DataFrame, penalty: float
) -> DataFrame:
    """Add ``trial`` (the preconditioned residual) and ``response`` (normal matrix times trial)."""
    model = model.withColumn("trial", F.expr("residual / scale")).drop("response")
    joined = skew_join(
        example_tokens, model.select("token", "trial"), "token", spread_by="example"
    )
    responses = (
        joined.selectExpr(
            "token", "sum(trial) OVER (PARTITION BY example) AS predicted"
        )
        .groupBy("token")
        .agg(F.sum("predicted").alias("response"))
    )
    regularized_response = F.col("response") + penalty * F.col("trial")
    return model.join(responses, "token").withColumn("response", regularized_response)

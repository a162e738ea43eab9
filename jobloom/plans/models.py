"""Models trained on the jobs: job family classification and pay estimation.

Each model is a table with one row per token that is joined to the jobs, so the full vocabulary
is used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.names import normalize_text, title_core
from jobloom.operators.joins import skew_join
from jobloom.operators.ridge import fit_token_effects
from jobloom.plans.market import with_details
from jobloom.session import materialize

_FAMILY_SMOOTHING = 0.1
# Shrinks each token's pay coefficient as if this many extra examples showed no effect.
_PAY_L2_PENALTY = 2.0


class FamilyPredictions(NamedTuple):
    """``predicted_family`` per job, and its accuracy on the held-out labels."""

    predictions: DataFrame
    held_out_accuracy: float | None


class PayEstimates(NamedTuple):
    """``estimated_pay`` per job, and its mean absolute error on the held-out jobs."""

    estimates: DataFrame
    held_out_error: float | None


def _prefix_features(prefix: str, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}:"), value))


def classify_families(jobs: DataFrame, labels: DataFrame) -> FamilyPredictions:
    """Predict each job's family with naive Bayes on its title and the skills in its posting.

    Labels marked ``held_out`` are used only to measure accuracy.
    """
    tokens = F.concat(
        F.expr("array_append(split(core, ' '), concat('title:', core))"),
        _prefix_features("skill", F.coalesce("skills", F.array())),
    )
    features = with_details(jobs).withColumn("core", title_core("job_title"))
    features = features.select("fingerprint", F.array_distinct(tokens).alias("tokens"))
    features = materialize(features.join(labels, "fingerprint", "left"))
    training_set = features.filter("job_family IS NOT NULL AND NOT held_out")

    # Families are labelled by hand, so there are few enough to collect to the driver.
    families = training_set.groupBy("job_family").agg(
        F.count("*"), F.sum(F.size("tokens"))
    )
    families = sorted(families.collect())
    if not families:
        null_predictions = jobs.selectExpr(
            "fingerprint", "CAST(NULL AS string) AS predicted_family"
        )
        return FamilyPredictions(null_predictions, None)
    counts_by_family = F.array(
        *(F.count_if(F.col("job_family") == name) for name, *_ in families)
    )
    job_tokens = training_set.select("job_family", F.explode("tokens").alias("token"))
    token_counts = materialize(
        job_tokens.groupBy("token").agg(counts_by_family.alias("counts"))
    )
    smoothing_total = _FAMILY_SMOOTHING * token_counts.count()

    def score_family(
        index: int, name: str, num_examples: int, num_tokens: int
    ) -> Column:
        likelihood = (F.col("counts")[index] + _FAMILY_SMOOTHING) / (
            num_tokens + smoothing_total
        )
        score = F.log(F.lit(num_examples)) + F.zeroifnull(F.sum(F.log(likelihood)))
        return F.struct(F.round(score, 9).alias("score"), F.lit(name).alias("name"))

    best_family = F.array_max(
        F.array(*(score_family(i, *family) for i, family in enumerate(families)))
    )
    job_tokens = features.withColumn("token", F.explode("tokens")).drop("tokens")
    predictions = materialize(
        skew_join(job_tokens, token_counts, "token", spread_by="fingerprint")
        .groupBy("fingerprint", "job_family", "held_out")
        .agg(best_family["name"].alias("predicted_family"))
    )
    accuracy = predictions.filter("held_out").selectExpr(
        "avg(int(predicted_family = job_family))"
    )
    return FamilyPredictions(
        predictions.select("fingerprint", "predicted_family"), accuracy.first()[0]
    )


def estimate_pay(jobs: DataFrame, held_out: Column) -> PayEstimates:
    """Estimate yearly pay from title, company and location by ridge regression on log pay.

    Seniority, occupation and region have multiplicative effects, which are additive in log space.
    The model is trained on the postings that state pay, except where ``held_out`` is true.
    """
    tokens = F.concat(
        F.split(normalize_text("job_title"), " "),
        _prefix_features("title", F.array(title_core("job_title"))),
        _prefix_features("company", F.array(normalize_text("company"))),
        _prefix_features(
            "place",
            F.transform(
                F.split("job_location", ","), lambda part: normalize_text(part)
            ),
        ),
    )
    features = with_details(jobs).select(
        "fingerprint",
        F.col("yearly_pay").alias("stated_pay"),
        held_out.alias("held_out"),
        F.array_distinct(tokens).alias("tokens"),
    )
    features = materialize(features)
    training_set = features.filter("stated_pay < double('infinity') AND NOT held_out")
    mean_log_pay = F.lit(
        training_set.select(F.avg(F.log1p("stated_pay"))).first()[0]
    ).cast("double")
    job_tokens = training_set.select(
        F.col("fingerprint").alias("example"),
        F.explode("tokens").alias("token"),
        (F.log1p("stated_pay") - mean_log_pay).alias("target"),
    )
    effects = fit_token_effects(materialize(job_tokens), _PAY_L2_PENALTY)

    estimate = F.round(
        F.expm1(
            mean_log_pay + F.greatest(F.zeroifnull(F.sum("effect")), -mean_log_pay)
        ),
        2,
    )
    job_tokens = features.withColumn("token", F.explode("tokens")).drop("tokens")
    estimates = materialize(
        skew_join(job_tokens, effects, "token", spread_by="fingerprint")
        .groupBy("fingerprint", "stated_pay", "held_out")
        .agg(estimate.alias("estimated_pay"))
    )
    mae = estimates.filter("held_out").selectExpr(
        "avg(abs(estimated_pay - stated_pay))"
    )
    return PayEstimates(estimates, mae.first()[0])

"""Labour market reports on the collected jobs: pay, skills and employers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.postings import parse_posting, normalize_skills, annualize_pay
from jobloom.operators.dedup import top_per_key
from jobloom.operators.medians import exact_medians
from jobloom.operators.sets import co_occurrence, weighted_sets
from jobloom.operators.sizing import limit_arrow_batch_size, repartition_if_small
from jobloom.session import materialize


def with_details(jobs: DataFrame) -> DataFrame:
    """Add ``job_type``, ``pay_text``, ``skills`` and ``yearly_pay``, all null without a posting."""
    parsed = limit_arrow_batch_size(repartition_if_small(jobs)).withColumn(
        "facts", parse_posting("posting")
    )
    details = parsed.selectExpr("* EXCEPT (facts)", "facts.*")
    return details.withColumns(
        {"skills": normalize_skills("skills"), "yearly_pay": annualize_pay("pay_text")}
    )


def posting_details(jobs: DataFrame) -> DataFrame:
    """Return the job type, pay and skills of each job that has a posting."""
    details = with_details(jobs.filter("posting IS NOT NULL"))
    return details.select("fingerprint", "job_type", "pay_text", "yearly_pay", "skills")


def pay_by_location(jobs: DataFrame) -> DataFrame:
    """Return posting counts (total and with pay) and mean and exact median pay per location."""
    details = with_details(jobs.filter("posting IS NOT NULL"))
    histogram = materialize(details.groupBy("job_location", "yearly_pay").count())
    count_with_pay = "sum(if(yearly_pay IS NULL, 0, count))"
    totals = histogram.groupBy("job_location").agg(
        F.expr("sum(count) AS postings"),
        F.expr(f"{count_with_pay} AS with_pay"),
        F.expr(f"try_divide(sum(yearly_pay * count), {count_with_pay}) AS mean_pay"),
    )
    non_null_pay = histogram.filter("yearly_pay IS NOT NULL")
    medians = exact_medians(non_null_pay, "job_location", "yearly_pay")
    return totals.join(
        medians.withColumnRenamed("median", "median_pay"), "job_location", "left"
    )


def skill_pairs(jobs: DataFrame) -> DataFrame:
    """Count co-occurring skill pairs; ``lift`` is the ratio of observed to expected frequency."""
    skill_sets = weighted_sets(posting_details(jobs), "skills")
    num_jobs_with_skills = skill_sets.selectExpr("CAST(sum(weight) AS double)").scalar()
    pairs = co_occurrence(skill_sets).withColumn("jobs", num_jobs_with_skills)
    return pairs.selectExpr(
        "a AS skill_a",
        "b AS skill_b",
        "together",
        "together * jobs / (CAST(weight_a AS double) * weight_b) AS lift",
    )


def top_companies(jobs: DataFrame, count: int = 5) -> DataFrame:
    """Return each location's top ``count`` companies by job count, with their share of its jobs."""
    counts = jobs.groupBy("job_location", "company").agg(
        F.expr("count(*) AS job_count")
    )
    totals = counts.groupBy("job_location").agg(F.expr("sum(job_count) AS total"))
    order_by = [F.desc("job_count"), "company"]
    top_ranked = top_per_key(counts, ["job_location"], order_by, count, "rank_no")
    return top_ranked.join(totals, "job_location").selectExpr(
        "job_location", "rank_no", "company", "job_count", "job_count / total AS share"
    )

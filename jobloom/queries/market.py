"""Labour market analytics on the collected jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.plans import market, models, names
from jobloom.queries.shared_sql import POSTING_DETAILS
from jobloom.sources.tables import Tables

log = logging.getLogger(__name__)


def posting_details_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job type, pay and skills from every stored posting."""
    return market.posting_details(Tables(spark, data_dir).read("jobs"))


POSTING_DETAILS_EXTRACT_SQL = (
    f"WITH {POSTING_DETAILS} SELECT * EXCLUDE (job_location) FROM details"
)


def pay_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median advertised annual pay per location."""
    return market.pay_by_location(Tables(spark, data_dir).read("jobs"))


PAY_BY_LOCATION_SQL = f"""
WITH {POSTING_DETAILS}
SELECT job_location, count(*) AS postings, count(yearly_pay) AS with_pay,
    avg(yearly_pay) AS mean_pay, median(yearly_pay) AS median_pay
FROM details GROUP BY job_location"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift of skills listed in the same posting."""
    return market.skill_pairs(Tables(spark, data_dir).read("jobs"))


SKILL_PAIRS_SQL = f"""
WITH {POSTING_DETAILS},
counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS n FROM job_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together,
    count(*) * (SELECT count(DISTINCT doc) FROM job_skills) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.doc = b.doc AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n"""


def top_companies_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by job count in each location."""
    return market.top_companies(Tables(spark, data_dir).read("jobs"))


TOP_COMPANIES_PER_LOCATION_SQL = """
SELECT job_location, (row_number() OVER (place ORDER BY count(*) DESC, company))::INT AS rank_no,
    company, count(*) AS job_count, count(*) / sum(count(*)) OVER place AS share
FROM jobs GROUP BY job_location, company
WINDOW place AS (PARTITION BY job_location) QUALIFY rank_no <= 5"""


def company_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company name variant to its canonical employer."""
    return names.resolve_companies(Tables(spark, data_dir).read("jobs"))


def job_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job titles into roles and role groups, using only the title text."""
    return names.title_groups(Tables(spark, data_dir).read("jobs"))


def job_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the manual labels and predict a job family for every job."""
    tables = Tables(spark, data_dir)
    result = models.classify_families(tables.read("jobs"), tables.read("job_labels"))
    log.info("accuracy on the held-out labels: %s", result.held_out_accuracy)
    return result.predictions


def pay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every job's annual pay. Fingerprints starting with 0, 1 or 2 form the test set."""
    is_held_out = F.col("fingerprint").rlike("^[012]")
    result = models.estimate_pay(Tables(spark, data_dir).read("jobs"), is_held_out)
    log.info("mean absolute error on the held-out jobs: %s", result.held_out_error)
    return result.estimates

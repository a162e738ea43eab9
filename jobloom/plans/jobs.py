"""Reports on the jobs table: data integrity, posting coverage and duplicate vacancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.fingerprints import (
    content_fingerprint,
    listing_fingerprint,
    looks_like_fingerprint,
)
from jobloom.functions.urls import ad_key
from jobloom.operators.components import connected_components
from jobloom.operators.joins import skew_join
from jobloom.schemas import LISTING_COLUMNS, LISTING_FIELDS
from jobloom.session import materialize


def integrity_problems(jobs: DataFrame) -> DataFrame:
    """Return one row per job and ``problem``: empty fields, malformed or mismatched hashes."""
    is_well_formed = looks_like_fingerprint("fingerprint")
    checks = {
        "empty_field": F.array_contains(F.array(*LISTING_COLUMNS), ""),
        "bad_fingerprint": ~is_well_formed,
        "wrong_fingerprint": is_well_formed
        & (F.col("fingerprint") != listing_fingerprint()),
        "wrong_posting_fingerprint": ~F.equal_null(
            "posting_fingerprint", content_fingerprint("posting")
        ),
    }
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return jobs.select("fingerprint", F.explode(problems).alias("problem")).dropna(
        subset="problem"
    )


def coverage_rollup(jobs: DataFrame) -> DataFrame:
    """Roll up posting coverage by company and location, by company, and overall."""
    counts = jobs.groupBy("company", "job_location").agg(
        F.expr("count(*) AS jobs"), F.expr("count(posting) AS postings")
    )
    return counts.rollup("company", "job_location").agg(
        F.expr("sum(jobs) AS job_count"),
        F.expr("sum(postings) AS fetched"),
        F.expr("sum(jobs - postings) AS pending"),
        F.expr("sum(postings) / sum(jobs) AS coverage"),
    )


def collapse_by_ad(jobs: DataFrame) -> DataFrame:
    """Deduplicate jobs by ad, preferring one with a posting, and count each ad's ``listings``."""
    sort_key = F.struct(
        F.isnull("posting").alias("pending"), "fingerprint", *LISTING_FIELDS
    )
    ads = (
        jobs.select(ad_key("url").alias("ad_key"), sort_key.alias("job"))
        .groupBy("ad_key", F.expr("if(ad_key IS NULL, job.fingerprint, NULL) AS loner"))
        .agg(F.expr("min(job) AS job"), F.expr("count(*) AS listings"))
    )
    fields = (f"job.{name}" for name in LISTING_FIELDS)
    return ads.select("job.fingerprint", "ad_key", *fields, "listings")


def repost_clusters(jobs: DataFrame) -> DataFrame:
    """Cluster jobs into vacancies by shared ad or identical title, company and location.

    Jobs with identical text map to one node, and the nodes of each ad are linked to its smallest
    node. The graph therefore has fewer edges than jobs, however many share an ad or a text.
    """
    text_hash = F.unhex(
        F.sha2(F.to_json(F.array("job_title", "company", "job_location")), 256)
    )
    job_nodes = materialize(
        jobs.select("fingerprint", text_hash.alias("node"), ad_key("url").alias("ad"))
    )

    ad_nodes = job_nodes.filter("ad IS NOT NULL").selectExpr("ad", "node AS a")
    node_bounds = ad_nodes.groupBy("ad").agg(
        F.expr("min(a) AS b"), F.expr("max(a) AS other")
    )
    edges = skew_join(
        ad_nodes, node_bounds.filter("b != other"), "ad", spread_by="a", how="inner"
    )
    components = connected_components(edges.select("a", "b"))

    labelled = skew_join(
        job_nodes, components, "node", spread_by="fingerprint"
    ).selectExpr("fingerprint", "coalesce(component, node) AS component")
    clusters = labelled.groupBy("component").agg(
        F.expr("min(fingerprint) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return skew_join(labelled, clusters, "component", spread_by="fingerprint").drop(
        "component"
    )

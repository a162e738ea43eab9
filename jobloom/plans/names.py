"""Entity resolution for company names, and grouping of job titles by role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.names import company_key, title_core
from jobloom.functions.urls import ad_key
from jobloom.operators.joins import skew_join
from jobloom.session import materialize

# Minimum job count ratio for a role to be the parent of a longer one that contains all its words.
_ROLE_DOMINANCE = 3


def resolve_companies(jobs: DataFrame) -> DataFrame:
    """Map each ``company`` spelling to a company key and a canonical (most frequent) spelling.

    Spellings match if they differ only in case, spacing, accents, punctuation or legal form. A name
    also resolves to a longer one that it is a prefix of ("Acme", "Acme Holdings") if the two share
    an ad and no other longer name qualifies.
    """
    spellings = jobs.groupBy("company").agg(F.expr("count(*) AS job_count"))
    spellings = spellings.withColumn("words", F.split(company_key("company"), " "))
    spellings = materialize(spellings.withColumn("name", F.array_join("words", "")))
    full_names = materialize(_resolve_full_names(jobs, spellings))
    keyed = skew_join(spellings, full_names, "name", spread_by="company")
    keyed = materialize(
        keyed.selectExpr(
            "company", "coalesce(full_name, name) AS company_key", "job_count"
        )
    )
    # Break frequency ties by readability: prefer spellings not in all caps, then complete ones.
    sort_key = (
        "struct(-job_count, company = upper(company), -size(split(trim(company), ' ')), "
        "octet_length(company), company)"
    )
    companies = keyed.groupBy("company_key").agg(
        F.expr(f"min({sort_key}).company AS canonical_company"),
        F.expr("count(*) AS spellings"),
        F.expr("sum(job_count) AS company_jobs"),
    )
    return skew_join(keyed, companies, "company_key", spread_by="company").select(
        "company",
        "company_key",
        "canonical_company",
        "job_count",
        "spellings",
        "company_jobs",
    )


def _resolve_full_names(jobs: DataFrame, spellings: DataFrame) -> DataFrame:
    """Map each ``name`` to the ``full_name`` that extends it and shares an ad, if unambiguous."""
    ads = jobs.select("company", ad_key("url").alias("ad")).dropna().distinct()
    ad_names = materialize(skew_join(ads, spellings, "company", spread_by="ad"))
    prefixes = (
        ad_names.filter("size(words) > 1")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS length")
        .selectExpr(
            "ad", "name AS full_name", "array_join(slice(words, 1, length), '') AS name"
        )
    )
    return (
        prefixes.join(ad_names, ["ad", "name"], "left_semi")
        .groupBy("name")
        .agg(F.expr("min(full_name) AS full_name"), F.expr("max(full_name) AS other"))
        .filter("full_name = other")
        .drop("other")
    )


def title_groups(jobs: DataFrame) -> DataFrame:
    """Map each distinct title to its ``role`` (no seniority or conditions) and ``title_group``.

    Roles are compared as unordered word sets. A role is the root of a group unless it contains a
    much more frequent one. Every other role is assigned to the root it contains that scores highest
    on job count and word rarity: "newly qualified ward nurse" maps to "ward nurse". Sharing a word
    is not enough, so "software engineer" and "train engineer" remain separate.
    """
    titles = jobs.groupBy("job_title").agg(F.expr("count(*) AS job_count"))
    titles = titles.withColumn("role", title_core("job_title"))
    words = F.sort_array(F.array_distinct(F.split("role", " ")))
    titles = materialize(titles.withColumn("words", words))
    roles = materialize(_compute_role_weights(titles))

    # Use each candidate parent's rarest word as the blocking key, since few other roles share it.
    candidate_parents = roles.filter(f"jobs >= {_ROLE_DOMINANCE}").selectExpr(
        "rarest AS word", "struct(jobs * weight AS strength, name, words, jobs) AS head"
    )
    matches = materialize(
        roles.selectExpr("words", "jobs", "explode(words) AS word")
        .join(candidate_parents, "word")
        .filter(f"head.jobs >= {_ROLE_DOMINANCE} * jobs")
        .filter("size(array_except(head.words, words)) = 0")
        .selectExpr("words", "head", "head.words AS head_words")
    )
    roots = (
        matches.join(
            matches.selectExpr("words AS head_words"), "head_words", "left_anti"
        )
        .groupBy("words")
        .agg(F.expr("max(head).name AS head"))
    )
    role_groups = roles.join(roots, "words", "left")
    role_groups = role_groups.selectExpr("words", "coalesce(head, name) AS title_group")
    assignments = materialize(
        skew_join(titles, role_groups, "words", spread_by="job_title")
    )
    group_totals = assignments.groupBy("title_group").agg(
        F.expr("count(*) AS group_titles"), F.expr("sum(job_count) AS group_jobs")
    )
    return skew_join(
        assignments, group_totals, "title_group", spread_by="job_title"
    ).select(
        "job_title", "role", "title_group", "job_count", "group_titles", "group_jobs"
    )


def _compute_role_weights(titles: DataFrame) -> DataFrame:
    """Return each word set's most common ``name``, job count, ``rarest`` word and summed IDF."""
    roles = titles.groupBy("words").agg(
        F.expr("max(struct(job_count, role)).role AS name"),
        F.expr("sum(job_count) AS jobs"),
    )
    role_words = materialize(roles.withColumn("word", F.explode("words")))
    word_counts = role_words.groupBy("word").agg(F.expr("sum(jobs) AS word_jobs"))
    idf = F.log1p(titles.selectExpr("sum(job_count)").scalar() / F.col("word_jobs"))
    return (
        skew_join(role_words, word_counts, "word", spread_by="name")
        .withColumn("rarity", idf)
        .groupBy("words", "name", "jobs")
        .agg(
            F.expr("round(sum(rarity), 6) AS weight"),
            F.expr("min(struct(word_jobs, word)).word AS rarest"),
        )
    )

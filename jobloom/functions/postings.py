"""Extract structured fields from job posting HTML."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.elements import Elements, by_class, parse_html

# Selectors for the posting fields.
JOB_TYPE = by_class("span", "jobType")
PAY = by_class("span", "pay")
SKILL = by_class("li", "skill")

# Number of pay periods in a working year.
PERIODS_PER_YEAR = {"an hour": 2080, "a month": 12, "a year": 1}

_AMOUNT = r"\$((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)"
_PAY_PATTERN = rf"\A{_AMOUNT}(?: - {_AMOUNT})? ({'|'.join(PERIODS_PER_YEAR)})\z"


def read_facts(postings: Elements) -> pa.Array:
    """Extract the raw job type, pay text and skills from each posting."""

    def get_trimmed_text(elements: Elements) -> pa.Array:
        return pc.ascii_trim_whitespace(elements.text())

    skills, posting_idx = postings.every(SKILL)
    fields = {
        "job_type": get_trimmed_text(postings.first(JOB_TYPE)),
        "pay_text": get_trimmed_text(postings.first(PAY)),
        "skills": postings.lists(get_trimmed_text(skills), posting_idx),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(~postings.found)
    )


def parse_posting(html: Column | str) -> Column:
    """Parse a posting into ``struct<job_type, pay_text, skills>``. Null input returns null."""
    return parse_html(
        html, read_facts, "job_type string, pay_text string, skills array<string>"
    )


def normalize_skills(skills: Column | str) -> Column:
    """Lowercase, deduplicate and sort skills, dropping empty strings."""
    lowercased = F.transform(skills, lambda skill: F.lower(skill))
    return F.sort_array(F.array_except(lowercased, F.array(F.lit(""))))


def annualize_pay(pay_text: Column | str) -> Column:
    """Pay such as ``$24.50 an hour`` or ``$52,000 - $61,000 a year`` as a yearly amount.

    A range counts as its middle. Any other wording gives null.
    """
    low, high, period = (
        F.regexp_extract(pay_text, _PAY_PATTERN, group) for group in (1, 2, 3)
    )
    low, high = (
        F.replace(amount, F.lit(",")).try_cast("double") for amount in (low, high)
    )
    periods_per_year = F.create_map(
        *(F.lit(part) for pair in PERIODS_PER_YEAR.items() for part in pair)
    )
    return F.coalesce((low + high) / 2, low) * F.try_element_at(
        periods_per_year, period
    )

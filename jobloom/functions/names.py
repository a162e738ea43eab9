"""Normalize company names and job titles for matching."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal suffixes of company names, in normalized form.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "company",
    "coop",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "ltee",
    "nv",
    "plc",
    "pty",
    "sa",
    "sarl",
    "ulc",
)
# Terms that describe seniority rather than the role.
SENIORITY_WORDS = (
    "apprentice",
    "graduate",
    "i",
    "ii",
    "iii",
    "intermediate",
    "iv",
    "jr",
    "junior",
    "lead",
    "senior",
    "sr",
    "trainee",
)
# Terms that describe working conditions, matched anywhere in the title.
CONDITION_WORDS = (
    "bilingual",
    "casual",
    "days",
    "evenings",
    "full time",
    "fulltime",
    "hiring",
    "hybrid",
    "nights",
    "on site",
    "onsite",
    "part time",
    "parttime",
    "permanent",
    "remote",
    "seasonal",
    "start now",
    "temporary",
    "urgent",
    "weekends",
)

# Maps Latin letters with diacritics (accents, strokes or hooks) to their base letters.
_BASE_LETTERS = {
    letter: base[1].lower()
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (base := re.match("LATIN SMALL LETTER ([A-Z]) WITH", unicodedata.name(letter)))
}
_LIGATURES = {"æ": "ae", "œ": "oe", "ð": "d", "þ": "th"}


def normalize_text(text: Column | str) -> Column:
    """Lowercase, strip accents and punctuation, and collapse whitespace. ``C++`` stays a word."""
    folded = F.translate(
        F.lower(F.upper(text)), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    for letter, replacement in _LIGATURES.items():
        folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    stripped = F.regexp_replace(folded, r"[\u0300-\u036f.'’]", "")
    return F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}&+#]+", " "))


def company_key(company: Column | str) -> Column:
    """Normalize a company name, removing a leading "the" and any legal suffixes.

    Names with no letters or digits are only trimmed.
    """
    normalized = F.trim(F.regexp_replace(normalize_text(company), " ?& ?", " and "))
    key = F.regexp_replace(
        normalized, rf"^the |(?: (?:and )?(?:{'|'.join(LEGAL_FORMS)}))+$", ""
    )
    return F.when(F.rlike(company, F.lit(r"[\p{L}\p{N}]")), key).otherwise(
        F.trim(company)
    )


def title_core(title: Column | str) -> Column:
    """Normalize a title and remove seniority and condition terms, unless nothing would remain.

    For example, ``Urgent - Senior Cook`` becomes ``cook``.
    """
    modifier_pattern = (
        rf"(?:^| )(?:{'|'.join([*SENIORITY_WORDS, *CONDITION_WORDS])})(?= |$)"
    )
    core = F.trim(F.regexp_replace(normalize_text(title), modifier_pattern, ""))
    return F.coalesce(F.nullif(core, F.lit("")), normalize_text(title))

"""Extract job cards from search result pages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.elements import (
    Elements,
    by_attribute,
    by_class,
    by_tag,
    parse_html,
)
from jobloom.functions.fingerprints import listing_fingerprint
from jobloom.functions.urls import DEFAULT_ORIGIN

# Selectors for the job board's layout, from the page container down to the card fields.
CONTAINER = by_attribute("id", "mosaic-provider-jobcards")
RESULT_LIST = by_class("ul", "jobsearch-ResultsList")
ITEM = by_tag("li")
CARD_TABLE = by_attribute(
    "class", "jobCard_mainContent big6_visualChanges", tag="table"
)
CARD_CONTENT = by_class("td", "resultContent")
TITLE = by_class("h2", "jobTitle")
LINK = by_tag("a")
COMPANY = by_class("span", "companyName")
LOCATION = by_class("div", "companyLocation")
# Badge text that prefixes the title of a newly posted listing.
NEW_BADGE = "new"

_CARD_SCHEMA = "struct<item_no int, heading string, company string, job_location string, href string>"


def read_result_lists(pages: Elements) -> pa.Array:
    """Return each page's item count, count of items without a card table, and complete cards."""
    result_lists = pages.first(CONTAINER).first(RESULT_LIST)
    items, page_idx = result_lists.children(ITEM)
    tables = items.first(CARD_TABLE)
    content = tables.first(CARD_CONTENT)
    heading = content.first(TITLE)
    cards = pa.record_batch(
        {
            "page": page_idx,
            "item_no": pa.array(
                np.arange(len(page_idx)) - np.searchsorted(page_idx, page_idx) + 1,
                pa.int32(),
            ),
            "heading": heading.text(),
            "company": content.first(COMPANY).text(),
            "job_location": content.first(LOCATION).text(),
            "href": heading.first(LINK).attribute("href"),
        }
    ).drop_null()
    card_page_idx = cards["page"].to_numpy()
    fields = {
        "items": pa.array(np.bincount(page_idx, minlength=len(pages)), pa.int32()),
        "skipped": pa.array(
            np.bincount(page_idx[~tables.found], minlength=len(pages)), pa.int32()
        ),
        "cards": pages.lists(
            cards.drop_columns("page").to_struct_array(), card_page_idx
        ),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(~result_lists.found)
    )


def parse_result_list(html: Column | str) -> Column:
    """Parse a page's result list into ``struct<items, skipped, cards>``, or null if absent."""
    return parse_html(
        html, read_result_lists, f"items int, skipped int, cards array<{_CARD_SCHEMA}>"
    )


def strip_badge(heading: Column) -> Column:
    """Strip one badge prefix, even mid-word, for compatibility with stored fingerprints."""
    return F.regexp_replace(heading, rf"\A{NEW_BADGE}", "")


def extract_job_cards(html: Column | str, origin: str = DEFAULT_ORIGIN) -> Column:
    """Return cards in page order as an array of structs: ``item_no`` and five listing columns."""

    def to_listing(card: Column) -> Column:
        title = strip_badge(card["heading"])
        url = F.concat(F.lit(origin), card["href"])
        company = card["company"]
        location = card["job_location"]
        return F.struct(
            card["item_no"].alias("item_no"),
            title.alias("job_title"),
            company.alias("company"),
            location.alias("job_location"),
            url.alias("url"),
            listing_fingerprint(title, company, location, url).alias("fingerprint"),
        )

    return F.coalesce(
        F.transform(parse_result_list(html)["cards"], to_listing), F.array()
    )

"""Common table expressions (CTEs) shared by the DuckDB queries."""

LISTING_COLUMNS_SQL = "job_title, company, job_location, url, fingerprint"

_FIELD_REGEX = r"([^\n\r\x{85}\x{2028}\x{2029}]+?)"
LINE_REGEX = f"""'"{_FIELD_REGEX}","{_FIELD_REGEX}","{_FIELD_REGEX}","{_FIELD_REGEX}","{_FIELD_REGEX}"'"""


def build_line_columns_sql(line_expr: str) -> str:
    """Build SQL that parses a line into the five listing columns (empty strings if no match)."""
    return f"unnest(regexp_extract({line_expr}, {LINE_REGEX}, {LISTING_COLUMNS_SQL.split(', ')}))"


VALID_RECORDS = f"""
parsed AS (SELECT *, {build_line_columns_sql("decode(msg_value)")} FROM listing_topic),
valid AS (SELECT * FROM parsed WHERE fingerprint <> ''),
first_records AS (SELECT DISTINCT ON (fingerprint) * FROM valid ORDER BY msg_offset)"""

INGESTED_JOBS = f"""{VALID_RECORDS},
new_listings AS (SELECT * FROM first_records ANTI JOIN jobs USING (fingerprint)),
ingested AS (
    SELECT {LISTING_COLUMNS_SQL}, posting, posting_fingerprint FROM jobs
    UNION ALL SELECT {LISTING_COLUMNS_SQL}, NULL, NULL FROM new_listings)"""

WORK_ITEMS = """
items AS (
    SELECT msg_offset, msg_time, decode(msg_key) AS fingerprint, decode(msg_value) AS url
    FROM work_topic)"""

ATTEMPTS = "attempts AS (SELECT DISTINCT * FROM posting_pages)"

LATEST_PAGES = """
latest_pages AS (
    SELECT DISTINCT ON (url) url, fetch_id, html FROM posting_pages
    WHERE html IS NOT NULL ORDER BY fetched_at DESC, fetch_id DESC)"""


def build_lines_cte(files_sql: str) -> str:
    """Build the ``lines`` CTE, which explodes ``file_text`` into ``line`` and ``line_no``."""
    return rf"""
split_files AS (SELECT *, regexp_split_to_array(file_text, '\r\n|\n|\r') AS pieces FROM {files_sql}),
lines AS (
    SELECT * FROM (
        SELECT * EXCLUDE (file_text, pieces), len(pieces) AS pieces, unnest(pieces) AS line,
            generate_subscripts(pieces, 1) AS line_no
        FROM split_files)
    WHERE line_no < pieces OR line <> '')"""


FILE_LINES = build_lines_cte("listing_files WHERE file_path LIKE '%.csv'")


def _build_elements_ctes(documents_sql: str) -> str:
    """Build the ``tokens`` and ``elements`` CTEs for well-nested HTML, pairing tags by depth."""
    return rf"""
tokens AS MATERIALIZED (
    SELECT doc, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT doc, regexp_extract_all(
            html, '(?s)<!--.*?-->|<script.*?</script>|</?[a-z](?:"[^"]*"|[^">])*>|[^<]+') AS pieces
        FROM ({documents_sql}))),
tags AS (
    SELECT *, regexp_extract(token, '^</?(\w+)', 1) AS tag, token LIKE '</%' AS ends,
        sum(if(ends, -1, 1)) OVER (PARTITION BY doc ORDER BY place) + ends::INT AS depth
    FROM tokens WHERE tag NOT IN ('', 'br', 'hr', 'img', 'input', 'link', 'meta', 'script')),
elements AS MATERIALIZED (
    SELECT doc, tag, token, depth, regexp_extract(token, ' class="([^"]*)"', 1) AS class,
        place AS opens, lead(place) OVER (PARTITION BY doc, depth ORDER BY place) AS closes
    FROM tags QUALIFY NOT ends)"""


def _build_element_predicate(tag: str, class_name: str) -> str:
    return (
        f"e.tag = '{tag}' AND list_contains(string_split(e.class, ' '), '{class_name}')"
    )


def _build_first_descendant_sql(parents_sql: str, predicate: str) -> str:
    return f"""(
    SELECT DISTINCT ON (p.doc, p.item_no) p.item_no, e.*
    FROM {parents_sql} p JOIN elements e ON e.doc = p.doc AND e.opens > p.opens AND e.opens < p.closes
    WHERE {predicate} ORDER BY e.opens)"""


def _build_unescape_sql(text_expr: str) -> str:
    for entity, code_point in (
        ("lt", 60),
        ("gt", 62),
        ("quot", 34),
        ("nbsp", 160),
        ("amp", 38),
    ):
        text_expr = f"replace({text_expr}, '&{entity};', chr({code_point}))"
    return text_expr


def _build_element_text_sql(elements_sql: str) -> str:
    text_expr = "string_agg(if(t.token LIKE '<%', '', t.token), '' ORDER BY place)"
    return f"""(
    SELECT e.doc, e.item_no, {_build_unescape_sql(text_expr)} AS text
    FROM {elements_sql} e JOIN tokens t ON t.doc = e.doc AND place BETWEEN opens AND closes
    GROUP BY ALL)"""


CARDS = f"""{_build_elements_ctes("SELECT DISTINCT page_id AS doc, html FROM result_pages")},
boxes AS (SELECT 0 AS item_no, * FROM elements WHERE token LIKE '% id="mosaic-provider-jobcards"%'),
lists AS {_build_first_descendant_sql("boxes", _build_element_predicate("ul", "jobsearch-ResultsList"))},
list_items AS (
    SELECT row_number() OVER (PARTITION BY e.doc ORDER BY e.opens)::INT AS item_no, e.*
    FROM lists p JOIN elements e ON e.doc = p.doc AND e.opens BETWEEN p.opens AND p.closes
    WHERE e.tag = 'li' AND e.depth = p.depth + 1),
card_tables AS {
    _build_first_descendant_sql(
        "list_items", "e.tag = 'table' AND e.class = 'jobCard_mainContent big6_visualChanges'"
    )
},
contents AS {_build_first_descendant_sql("card_tables", _build_element_predicate("td", "resultContent"))},
headings AS {_build_first_descendant_sql("contents", _build_element_predicate("h2", "jobTitle"))},
links AS {_build_first_descendant_sql("headings", "e.tag = 'a'")},
hrefs AS (SELECT *, regexp_extract(token, ' href="([^"]*)"', 1) AS href FROM links),
cards AS MATERIALIZED (
    SELECT doc AS page_id, item_no, regexp_replace(heading.text, '^new', '') AS job_title,
        employer.text AS company, site.text AS job_location,
        'https://jobs.example' || {_build_unescape_sql("href")} AS url,
        sha256(job_title || company || job_location || url) AS fingerprint
    FROM hrefs
    JOIN {_build_element_text_sql("headings")} heading USING (doc, item_no)
    JOIN {_build_element_text_sql(_build_first_descendant_sql("contents", _build_element_predicate("span", "companyName")))} employer
        USING (doc, item_no)
    JOIN {_build_element_text_sql(_build_first_descendant_sql("contents", _build_element_predicate("div", "companyLocation")))} site
        USING (doc, item_no)
    WHERE token LIKE '% href="%'),
stored_pages AS (
    SELECT DISTINCT page_id, crawl_id, page_start, fetched_at, html IS NULL AS failed
    FROM result_pages)"""

CRAWL_STOP_RULE = f"""{CARDS},
latest_loads AS (
    SELECT DISTINCT ON (crawl_id, page_start) * FROM stored_pages
    ORDER BY fetched_at DESC, page_id DESC),
offsets AS (
    SELECT crawl_id, unnest(range(0, 900, 10))::INT AS page_start
    FROM (SELECT DISTINCT crawl_id FROM stored_pages)),
walk_cards AS (
    SELECT *, min(page_start) OVER (PARTITION BY crawl_id, fingerprint) AS first_start
    FROM offsets LEFT JOIN latest_loads USING (crawl_id, page_start)
    LEFT JOIN cards USING (page_id)),
walk_pages AS (
    SELECT crawl_id, page_start, page_id, count(DISTINCT fingerprint) AS listings,
        count(DISTINCT fingerprint) FILTER (page_start = first_start) AS unseen
    FROM walk_cards GROUP BY ALL),
walks AS (
    SELECT *, min(if(unseen = 0, page_start, 890)) OVER (PARTITION BY crawl_id) AS last_start
    FROM walk_pages)"""

SCRAPED_FILES = f"""{CRAWL_STOP_RULE},
page_lines AS (
    SELECT page_id, min(item_no) AS place,
        arg_max('"' || concat_ws('","', {LISTING_COLUMNS_SQL}) || '"' || chr(10), item_no) AS line
    FROM cards GROUP BY page_id, fingerprint),
scraped_files AS (
    SELECT crawl_id, page_start, page_start || '.csv' AS file_name,
        coalesce(string_agg(line, '' ORDER BY place), '') AS file_text, listings
    FROM walks LEFT JOIN page_lines USING (page_id) WHERE page_start <= last_start GROUP BY ALL)"""

_TRIMMED_TEXT_SQL = r"regexp_replace(text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
_AMOUNT_REGEX = r"\$((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)"

POSTING_DETAILS = f"""{_build_elements_ctes("SELECT fingerprint AS doc, posting AS html FROM jobs")},
bodies AS (
    SELECT fingerprint AS doc, 0 AS item_no, 0 AS opens, length(posting) AS closes FROM jobs),
job_types AS (
    SELECT doc, {_TRIMMED_TEXT_SQL} AS job_type
    FROM {_build_element_text_sql(_build_first_descendant_sql("bodies", _build_element_predicate("span", "jobType")))}),
pays AS (
    SELECT doc, {_TRIMMED_TEXT_SQL} AS pay_text,
        regexp_extract(pay_text, '^{_AMOUNT_REGEX}(?: - {_AMOUNT_REGEX})? (an hour|a month|a year)$',
            ['low', 'high', 'unit']) AS pay,
        try_cast(replace(pay['low'], ',', '') AS DOUBLE) AS low,
        try_cast(replace(pay['high'], ',', '') AS DOUBLE) AS high,
        coalesce((low + high) / 2, low)
            * CASE pay['unit'] WHEN 'an hour' THEN 2080 WHEN 'a month' THEN 12 ELSE 1 END
            AS yearly_pay
    FROM {_build_element_text_sql(_build_first_descendant_sql("bodies", _build_element_predicate("span", "pay")))}),
skill_items AS (SELECT opens AS item_no, * FROM elements e WHERE {_build_element_predicate("li", "skill")}),
job_skills AS (
    SELECT DISTINCT doc, lower({_TRIMMED_TEXT_SQL}) AS skill FROM {_build_element_text_sql("skill_items")} WHERE skill <> ''),
details AS (
    SELECT fingerprint, job_location, job_type, pay_text, yearly_pay, coalesce(skills, []) AS skills
    FROM (SELECT fingerprint AS doc, * FROM jobs WHERE posting IS NOT NULL)
    LEFT JOIN job_types USING (doc) LEFT JOIN pays USING (doc)
    LEFT JOIN (SELECT doc, list(skill ORDER BY skill) AS skills FROM job_skills GROUP BY doc)
        USING (doc))"""

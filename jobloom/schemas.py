"""Column names and schemas for the collector's tables and topics."""

LISTING_FIELDS = ("job_title", "company", "job_location", "url")
LISTING_COLUMNS = (*LISTING_FIELDS, "fingerprint")
POSTING_COLUMNS = ("posting", "posting_fingerprint")
JOB_COLUMNS = (*LISTING_COLUMNS, *POSTING_COLUMNS)
RECORD_COLUMNS = ("msg_offset", "msg_time", "msg_key", "msg_value")

LISTING_SCHEMA = ", ".join(f"{name} string" for name in LISTING_COLUMNS)
JOB_SCHEMA = ", ".join(f"{name} string" for name in JOB_COLUMNS)
RECORD_SCHEMA = (
    "msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary"
)

TABLES = {
    "searches": "search_id bigint, term string, place string",
    "crawls": "crawl_id bigint, search_id bigint, started_at timestamp",
    "result_pages": (
        "page_id bigint, crawl_id bigint, page_start int, url string, fetched_at timestamp, "
        "html string"
    ),
    "listing_files": "file_path string, modified_at timestamp, file_text string",
    "listing_topic": RECORD_SCHEMA,
    "jobs": JOB_SCHEMA,
    "work_topic": RECORD_SCHEMA,
    "posting_pages": (
        "fetch_id bigint, url string, fetched_at timestamp, http_status int, elapsed_ms int, "
        "redirect_url string, html string"
    ),
    "group_commits": (
        "commit_id bigint, group_name string, topic_name string, next_offset bigint, "
        "committed_at timestamp"
    ),
    "job_labels": "fingerprint string, job_family string, held_out boolean",
    "site_pages": "version_id bigint, url string, live_from timestamp, html string",
}

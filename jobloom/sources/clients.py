"""Clients for fetching web pages. Each task opens one client and reuses it for all of its URLs.

A cluster can overwhelm a site, so requests can be throttled: ``max_tasks`` limits concurrency, and
each request is delayed by a random duration within ``pause_seconds``.
"""

import random
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from jobloom.functions.prettify import prettify


def _require_http_url(url: str) -> None:
    """Reject non-HTTP(S) URLs so that scraped links cannot make an executor read local files."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url!r}")


@dataclass(frozen=True)
class HttpClient:
    """Fetches raw HTML over HTTP, without rendering it."""

    timeout_seconds: float = 30.0
    pause_seconds: tuple[float, float] = (0.0, 0.0)
    max_tasks: int | None = None

    def __call__(self, url: str) -> str:
        _require_http_url(url)
        time.sleep(random.uniform(*self.pause_seconds))
        with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.read().decode(charset, errors="replace")


def headless_chrome() -> Any:
    """Start a headless Chrome driver. Requires Selenium and Chrome on the executors."""
    try:
        from selenium import webdriver
    except ImportError as error:
        raise ImportError(
            "loading pages in a browser needs jobloom[browser]"
        ) from error
    options = webdriver.ChromeOptions()
    options.add_argument("--headless=new")
    return webdriver.Chrome(options=options)


@dataclass(frozen=True)
class BrowserClient:
    """Renders pages in a browser to run their JavaScript. Pretty-prints the HTML by default."""

    timeout_seconds: float = 30.0
    pause_seconds: tuple[float, float] = (0.0, 0.0)
    max_tasks: int | None = None
    indent: bool = True
    start_browser: Callable[[], Any] = headless_chrome

    @contextmanager
    def open(self) -> Iterator[Callable[[str], str]]:
        browser = self.start_browser()

        def fetch_page(url: str) -> str:
            _require_http_url(url)
            time.sleep(random.uniform(*self.pause_seconds))
            browser.get(url)
            return prettify(browser.page_source) if self.indent else browser.page_source

        try:
            browser.set_page_load_timeout(self.timeout_seconds)
            yield fetch_page
        finally:
            browser.quit()


# Preset for settings files: up to four browsers, with a 2-5 second delay before each request.
THROTTLED_BROWSER = BrowserClient(pause_seconds=(2.0, 5.0), max_tasks=4)

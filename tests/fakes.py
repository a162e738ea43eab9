"""Stand-ins for the job board, the browser and a lost executor. All pages are made up."""

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CallLog:
    """Notes that tasks leave in a folder for the test to read."""

    folder: Path

    def note(self, text: str) -> None:
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(text)

    def notes(self) -> list[str]:
        return sorted(path.read_text() for path in self.folder.glob("*"))


@dataclass(frozen=True)
class FakeJobBoard:
    """A fetch function that serves each term's result pages, and a posting for any other url."""

    results: dict[str, list[str]]
    journal: CallLog

    def __call__(self, url: str) -> str:
        self.journal.note(url)
        parameters = parse_qs(urlsplit(url).query)
        if "q" not in parameters:
            return f"<p>{parameters['ad'][0]}</p>"
        return self.results[parameters["q"][0]][int(parameters["start"][0]) // 10]


class FakeBrowser:
    """The part of a Selenium browser that the client uses."""

    def __init__(self, journal: CallLog):
        self._journal = journal
        self.page_source = ""
        journal.note("started")

    def set_page_load_timeout(self, seconds: float) -> None:
        pass

    def get(self, url: str) -> None:
        if "slow" in url:
            raise TimeoutError(url)
        self.page_source = f"<P>{url}</P>"

    def quit(self) -> None:
        self._journal.note("quit")


def fail_first_attempt(batches: Iterator) -> Iterator:
    """Passes a task's rows on, and then fails unless the task is being tried again."""
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise ConnectionError("executor lost")

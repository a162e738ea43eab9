import random

import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch) -> None:
    """Force shuffle joins, as if both sides were too large to broadcast."""
    monkeypatch.setattr("jobloom.llm.documents.BROADCAST_BYTES", -1)

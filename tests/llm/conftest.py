from functools import partial

import pytest
from pyspark.sql import SparkSession

from loanloom.operators.joins import hottest


@pytest.fixture
def salted(spread_out: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """The session without broadcast joins, and with keys counting as hot from ten rows on."""
    for module in ("documents", "simhash"):
        monkeypatch.setattr(
            f"loanloom.llm.{module}.hottest", partial(hottest, min_rows=10)
        )
    monkeypatch.setattr("loanloom.llm.documents.MAX_BROADCAST_ROWS", 0)
    return spread_out

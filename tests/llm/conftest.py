"""Shared fixtures for the corpus tests."""

import pytest

from shelfscope.llm import counting
from shelfscope.storage.scratch import Interim
from tests.llm.support import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each counting step materialized during the test."""
    plans = []

    def capture_plan(df, label):
        plans.append(get_physical_plan(df))
        return Interim(df, label)

    monkeypatch.setattr(counting, "Interim", capture_plan)
    return plans

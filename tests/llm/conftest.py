"""Fixtures that force the query plans used for very large corpora."""

import pytest

from tonewire.llm import blocks, parcels
from tonewire.operators import sizing


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Simulate a large corpus: shrink blocks, relay parcels and disable result broadcasting."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 12_000)
    monkeypatch.setattr(parcels, "MAX_DIRECT_RECEIVERS", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)

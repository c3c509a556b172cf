"""Helpers of the training-data operators that work inside tasks."""

from __future__ import annotations

from types import SimpleNamespace

from keyedstreams.llm import text_arrays


def test_a_task_gives_spare_memory_back_after_its_last_batch(monkeypatch):
    steps = []
    pool = SimpleNamespace(release_unused=lambda: steps.append("released"))
    monkeypatch.setattr(text_arrays.pa, "default_memory_pool", lambda: pool)
    for batch in text_arrays.tidy(iter(["first", "last"])):
        steps.append(batch)
    assert steps == ["first", "last", "released"]

"""What worker processes keep between tasks, and what they give back."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from dialtone.llm import words


def test_what_one_stage_kept_is_gone_when_another_reads_texts(monkeypatch):
    stage, made = SimpleNamespace(stageId=lambda: now), []
    monkeypatch.setattr(words.TaskContext, "get", lambda: stage)
    texts = pa.RecordBatch.from_arrays([pa.array([b"a b"])], ["text"])
    for now in (1, 1, 2):
        assert words.kept_by_worker("cache", lambda: made.append(now) or len(made)) == len(made)
        assert len(list(words.chunks(iter([texts])))) == 1 and len(words._kept) == 1
    assert made == [1, 2]
    now = 3
    assert len(list(words.chunks(iter([texts])))) == 1 and not words._kept


def test_freed_memory_goes_back_to_the_system():
    def used() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    held = [bytearray(b"x") * 100_000 for _ in range(1000)]
    held = held[-1:]
    before = used()
    words.release_memory()
    assert len(held) == 1 and used() < before - 50_000_000

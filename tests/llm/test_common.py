"""Memory of the Python workers that run the corpus operators."""

import os
import sys

import pytest

from lendroll.llm.common import release_memory


def resident_mb() -> float:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


@pytest.mark.skipif(sys.platform != "linux", reason="reads the size of a process from /proc")
def test_freed_memory_goes_back():
    """Texts that a task has dropped don't stay in its worker, even with a newer one still in use."""
    texts = [bytes(2000) for _ in range(60_000)]
    last = texts[-1]
    del texts
    before = resident_mb()
    release_memory()
    assert before - resident_mb() > 50
    assert len(last) == 2000

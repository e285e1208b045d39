"""Submit independent Spark jobs at the same time.

Spark runs jobs submitted from different threads of one application concurrently, so
independent small jobs (building several reference tables, materialising several
tables) share the cores instead of waiting for each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run each callable in its own thread and return their results by name."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}

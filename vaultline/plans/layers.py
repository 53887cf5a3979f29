"""Run the independent writes of one warehouse layer as concurrent Spark jobs.

Within a layer (the three hubs, the three links, the satellites, the five
dimensions) no table reads another, so their jobs are submitted together from
separate threads of one session and share the cluster.  A layer finishes, and
its first error is raised, before the next layer starts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_layer(steps: list[Callable[[], T]]) -> list[T]:
    """Run ``steps`` concurrently; return their results in order, or raise the first error."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]

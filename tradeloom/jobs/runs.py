"""Resumable execution of multi-stage jobs."""

import hashlib
import logging
import re
import time
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from tradeloom.errors import MissingColumnError, MissingTableError
from tradeloom.session import run_concurrently
from tradeloom.sources.storage import exists, touch
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Run:
    """A single job execution. Restarting with the same run ID skips completed stages.

    `work` is a run-scoped warehouse for the run's topic, checkpoints and intermediate tables.
    Concurrent runs against the same warehouse are not supported.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.id = run_id or uuid.uuid4().hex
        digest = hashlib.sha256(self.id.encode()).hexdigest()[:12]
        self.name = f"run_{re.sub(r'[^A-Za-z0-9]+', '_', self.id)[:64]}_{digest}"
        self.work = Warehouse(warehouse.spark, warehouse.path(self.name, "runs"))

    def stages(self, *steps: Sequence[Callable[[], object]]) -> None:
        """Run steps sequentially and the stages within each step concurrently.

        Each stage is named after its function.
        """
        for step in steps:
            run_concurrently(
                self.work.spark, [partial(self.stage, f.__name__, f) for f in step]
            )

    def is_done(self, name: str) -> bool:
        """Return whether the stage's completion marker exists."""
        return exists(self.work.spark, self.work.path(name, "done"))

    def stage(self, name: str, action: Callable[[], object]) -> None:
        """Run a stage unless it has already completed, retrying once on failure.

        `action` must be idempotent. Missing table and column errors are not retried.
        """
        if self.is_done(name):
            log.info("run %s: stage %s is already done", self.id, name)
            return
        start_time = time.monotonic()
        try:
            action()
        except (MissingTableError, MissingColumnError):
            raise
        except Exception:
            log.exception(
                "run %s: stage %s failed and is tried once more", self.id, name
            )
            action()
        touch(self.work.spark, self.work.path(name, "done"))
        log.info(
            "run %s: stage %s took %.1f s", self.id, name, time.monotonic() - start_time
        )

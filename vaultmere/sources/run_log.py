"""Track batch job progress with marker files under `<output>/runs/<run number>/`.

`started.json` reserves the run number, `<stage>.<outcome>` records a stage's outcome, and
`ended` releases the lock for the next run. Markers are never overwritten or deleted.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError

from vaultmere.sources.files import Folder

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
_STARTED, _ENDED = "started.json", "ended"


class OutputInUseError(RuntimeError):
    """Raised when another run holds the lock on the output directory."""


@dataclass(frozen=True)
class Run:
    """A single run of the job against an output directory."""

    folder: Folder
    number: int

    @classmethod
    def latest(cls, folder: Folder) -> "Run | None":
        """Return the most recently started run, or None if there are no runs."""
        markers = folder.glob(f"runs/*/{_STARTED}")
        return cls(folder, int(markers[-1].split("/")[1])) if markers else None

    @classmethod
    @contextmanager
    def start(
        cls,
        folder: Folder,
        settings: Mapping[str, str],
        *,
        resume: bool,
        take_over: bool,
    ) -> Iterator["Run"]:
        """Start a new run and lock the output directory until it ends.

        With `resume`, the run inherits the previous run's completed stages if the `settings`
        match. With `take_over`, a run that never ended is treated as dead and its lock is ignored.
        """
        previous = cls.latest(folder)
        if previous and not take_over and not folder.exists(previous._marker(_ENDED)):
            raise OutputInUseError(
                f"run {previous.number} on {folder.location} has not ended"
            )
        should_resume = (
            resume and previous and previous._header().get("settings") == settings
        )
        inherited_stages = previous.finished_stages() if should_resume else {}

        run = cls(folder, previous.number + 1 if previous else 1)
        run._claim({"settings": settings, "inherited": inherited_stages})
        try:
            yield run
        finally:
            folder.create(run._marker(_ENDED))

    def record(self, stage: str, outcome: str, detail: str = "") -> None:
        """Record the outcome of a stage."""
        self.folder.create(self._marker(f"{stage}.{outcome}"), detail)

    def outcomes(self) -> dict[str, str]:
        """Return the outcome of each stage recorded by this run."""
        markers = self.folder.glob(
            self._marker(f"*.{{{SUCCEEDED},{FAILED},{SKIPPED}}}")
        )
        return dict(marker.rpartition("/")[2].split(".") for marker in markers)

    def finished_stages(self) -> dict[str, int]:
        """Map each successful stage, including inherited ones, to the run that completed it."""
        succeeded = [
            stage for stage, outcome in self.outcomes().items() if outcome == SUCCEEDED
        ]
        return self._header().get("inherited", {}) | dict.fromkeys(
            succeeded, self.number
        )

    def check_not_taken_over(self) -> None:
        """Raise if a later run has taken over the output directory."""
        if self.latest(self.folder).number != self.number:
            raise OutputInUseError(
                f"run {self.number} on {self.folder.location} was taken over"
            )

    def _claim(self, header: dict) -> None:
        try:
            self.folder.create(self._marker(_STARTED), json.dumps(header))
        except Py4JJavaError as error:
            if not self.folder.exists(self._marker(_STARTED)):
                raise
            raise OutputInUseError(
                f"another run has started on {self.folder.location}"
            ) from error

    def _header(self) -> dict:
        # The file may be empty if the run was killed during startup.
        return json.loads(self.folder.read(self._marker(_STARTED)) or "{}")

    def _marker(self, name: str) -> str:
        return f"runs/{self.number:06d}/{name}"

"""Track the completed steps of a run so that an interrupted run can be resumed."""

import logging
from collections.abc import Callable

from hearthline.files import SharedPath
from hearthline.plans.workspace import Workspace
from hearthline.scratch import releasing_intermediates

log = logging.getLogger(__name__)


class RunJournal:
    """Tracks the progress of the workspace's latest run. Starts a new run unless ``resume`` is set.

    A step is marked complete only after all its output is written, so a partially written step is always rerun.
    """

    def __init__(self, workspace: Workspace, resume: bool = False):
        self._file = SharedPath(workspace.spark, f"{workspace.folder}/journal.json")
        previous_state = (self._file.read_json() if resume else None) or {
            "attempt": 0,
            "finished_in": {},
        }
        self.attempt: int = previous_state["attempt"] + 1
        self.finished_in: dict[str, int] = previous_state["finished_in"]
        self._save()

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless a previous attempt of this run already completed the step."""
        if name in self.finished_in:
            log.info("%s was finished in attempt %d", name, self.finished_in[name])
            return
        with releasing_intermediates():
            action()
        self.finished_in[name] = self.attempt
        self._save()

    def _save(self) -> None:
        self._file.write_json(
            {"attempt": self.attempt, "finished_in": self.finished_in}
        )

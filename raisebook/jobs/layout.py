"""Output directory layout for a pipeline run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputLayout:
    """Standard stage output paths under a root directory."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def flagged(self) -> str:
        return f"{self.root}/flagged"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

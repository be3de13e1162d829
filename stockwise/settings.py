"""Planning constants shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Horizon:
    """A run of consecutive integer periods (weeks) to plan.

    ``tail`` is the number of final weeks whose backlog is not scored: a
    plan cannot react to them within the horizon.
    """

    start: int
    weeks: int = 4
    tail: int = 3

    @property
    def end(self) -> int:
        return self.start + self.weeks - 1

    @property
    def scored_before(self) -> int:
        """First week whose backlog ratio is no longer scored."""
        return self.start + self.weeks - self.tail

    def periods(self) -> list[int]:
        return list(range(self.start, self.end + 1))


@dataclass(frozen=True)
class PlanSettings:
    """Weights and tolerances of plan scoring and the threshold sweep.

    penalty: revenue lost per unit of unmet stock-lane orders.
    step, floor: the epsilon sweep lowers the service threshold by ``step``
        from the best service total L while it stays above ceil(floor * L).
    tolerance: slack allowed when checking solver output against plan rules.
    threshold_slack: slack when comparing a service total with a threshold.
    """

    penalty: float = 1.8
    step: float = 0.5
    floor: float = 0.85
    tolerance: float = 0.1
    threshold_slack: float = 1e-9


# The horizon of the planning run the jobs reproduce: weeks 46 to 52.
PLAN_HORIZON = Horizon(start=46, weeks=7, tail=3)
DEFAULT_SETTINGS = PlanSettings()

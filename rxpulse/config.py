"""Business parameters of the KPI jobs.

Every rule that a hospital group may want to change (site tokens in file names,
the turnaround limit, ranking blends, list sizes, the default hospital for
prescriptions, scorecard weights) lives here as a plain value, so jobs can be
run for another set of hospitals without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class KpiSettings:
    # Hospitals and the file-name tokens that identify them, in priority order:
    # a name holding tokens of both hospitals goes to the first one listed.
    site_tokens: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("NRH", ("nrh", "northridge")),
        ("WVH", ("wvh", "westvalley")),
    )
    # Domain tokens in file names, checked in this order.
    rx_token: str = "wasfaty"
    hold_token: str = "hold"
    stat_token: str = "stat"
    report_extension: str = ".xlsx"
    # Prescriptions without a matching physician rule go here.
    default_rx_site: str = "WVH"
    # An urgent order is compliant when dispensed within this many minutes.
    stat_limit_minutes: float = 30.0
    # performance_index = completion_weight*completion + workload_weight*workload_index
    completion_weight: float = 0.6
    workload_weight: float = 0.4
    top_physicians: int = 30
    top_medications: int = 50
    unknown_name: str = "Unknown"
    unspecified_reason: str = "Unspecified"
    # Scorecard model: regular staff blend and the minimum urgent orders for STAT to count.
    dispensing_weight: float = 70.0
    stat_weight: float = 30.0
    stat_min_orders: int = 10
    # Clinical track weights: interventions, acceptance, reviews.
    clinical_weights: tuple[float, float, float] = (40.0, 35.0, 25.0)
    # Role split of the final score: (operational, administrative) in percent.
    role_weights: dict = field(
        default_factory=lambda: {
            "Staff": (100.0, 0.0),
            "Supervisor": (50.0, 50.0),
            "Manager": (60.0, 40.0),
        }
    )

    @property
    def sites(self) -> tuple[str, ...]:
        return tuple(site for site, _ in self.site_tokens)


DEFAULT = KpiSettings()

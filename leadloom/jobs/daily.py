"""Resumable daily run that builds all six data products under one run timestamp."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from leadloom.jobs import inputs
from leadloom.jobs.report import Report, write_report_tables
from leadloom.plans.funnel.milestones import stage_by_phone
from leadloom.plans.leads.roster import build_family_roster
from leadloom.plans.orders.status import purchase_status
from leadloom.plans.routing.routes import (
    CLASS_COLUMNS,
    combine_standing,
    route_by_standing,
)
from leadloom.plans.shipments.tracing import build_campaign_extract
from leadloom.session import run_concurrently
from leadloom.settings import (
    CAMPAIGN_FAMILY,
    CAMPAIGN_NAME,
    ROUTING_RULES,
    RoutingRules,
)
from leadloom.sinks.exports import (
    Export,
    open_export,
    publish_tables,
    run_stamp,
    write_tables,
)
from leadloom.sinks.publishing import require_same_run
from leadloom.sources.tables import Sources

Tables = dict[str, Export]


@dataclass(frozen=True)
class DailyRun:
    """Writes each data product to `<output>/<stamp>/<product>`.

    Products are published independently. Restarting with the same run time keeps completed
    products and rebuilds the rest. A restart with different rules, family or campaign is rejected,
    because the products would be inconsistent with each other.
    """

    sources: Sources
    output: str
    run_time: datetime
    rules: RoutingRules = ROUTING_RULES
    family: str = CAMPAIGN_FAMILY
    campaign_name: str = CAMPAIGN_NAME

    @property
    def stamp(self) -> str:
        """The run timestamp, used as the name of this run's directory."""
        return run_stamp(self.run_time)

    def run(self) -> dict[str, int]:
        """Build any incomplete products and return the row count of every product."""
        return {
            product: count
            for phase in self.phases()
            for product, count in phase.items()
        }

    def phases(self) -> Iterator[dict[str, int]]:
        """Build the products in phases, yielding the row counts as each phase completes.

        Products within a phase are built concurrently. The second phase depends on the first.
        """
        config = {
            "rules": repr(self.rules),
            "family": self.family,
            "campaign": self.campaign_name,
        }
        require_same_run(self._inputs.spark, f"{self.output}/{self.stamp}", config)
        first_phase = {
            "deal_stage_by_phone": self._deal_stages,
            "purchase_status_by_phone": self._purchase_status,
            "lead_roster": self._lead_roster,
        }
        second_phase = {
            "campaign_shipments_export": self._shipments,
            "route_audience": self._routed_list,
            "conversion_report": self._report,
        }
        for writers in (first_phase, second_phase):
            tasks = [
                partial(self._complete, product, write)
                for product, write in writers.items()
            ]
            yield dict(zip(writers, run_concurrently(self.sources.spark, *tasks)))

    @cached_property
    def _inputs(self) -> Sources:
        required_inputs = (
            inputs.ROUTING,
            inputs.LEAD_ROSTER,
            inputs.SHIPMENT_EXTRACT,
            inputs.REPORT,
        )
        return self.sources.needing(*required_inputs)

    def _complete(self, product: str, write: Callable[[str], Tables]) -> int:
        run_dir = f"{self.output}/{self.stamp}"
        tables = publish_tables(
            self.sources.spark, run_dir, product, write, resume=True
        )
        if write == self._report:
            return Report(tables).row_count
        return sum(table.row_count for table in tables.values())

    def _deal_stages(self, path: str) -> Tables:
        sources = self._inputs
        tables = (
            sources.deals,
            sources.stage_history,
            sources.stages,
            sources.contact_points,
        )
        return _write(stage_by_phone(*tables, self.rules.funnel), path)

    def _purchase_status(self, path: str) -> Tables:
        sources, rules = self._inputs, self.rules
        status = purchase_status(
            sources.purchases,
            sources.packages,
            rules.excluded_package_text,
            None,
            rules.count_groups,
        )
        return _write(status, path)

    def _lead_roster(self, path: str) -> Tables:
        sources = self._inputs
        roster = build_family_roster(
            sources.leads, sources.campaigns, sources.contact_points, self.family
        )
        return _write(roster, path)

    def _shipments(self, path: str) -> Tables:
        sources = self._inputs
        tables = (sources.shipments, sources.campaigns, sources.deals, sources.leads)
        extract_df = build_campaign_extract(*tables, self.family, self.campaign_name)
        return {} if extract_df.isEmpty() else _write(extract_df, path)

    def _routed_list(self, path: str) -> Tables:
        """Route the audience using two first-phase products to avoid rereading the CRM."""
        spark = self.sources.spark
        stages, purchases = (
            open_export(spark, f"{self.output}/{self.stamp}/{product}").read(spark)
            for product in ("deal_stage_by_phone", "purchase_status_by_phone")
        )
        status_by_phone = combine_standing(stages, purchases)
        routed_df = route_by_standing(
            self._inputs.audience, status_by_phone, self.rules
        )
        return _write(routed_df.drop(*CLASS_COLUMNS), path)

    def _report(self, path: str) -> Tables:
        return write_report_tables(self._inputs.report_rows, path)


def _write(df: DataFrame, path: str) -> Tables:
    return write_tables({"": df}, path)

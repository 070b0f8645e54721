"""Row-by-row reference implementation in plain Python that shares no code with the library.

`ExpectedResults(tables)` has one attribute per entry point, of the same name, holding a list of dicts.
"""

from functools import cached_property

from tests.brute_force.ads_and_bills import ExpectedAdsAndBills
from tests.brute_force.loads import ExpectedLoads
from tests.brute_force.orders import ExpectedOrders
from tests.brute_force.products import ExpectedProducts
from tests.brute_force.reports import ExpectedReports
from tests.brute_force.values import index_by_key, get_key


class ExpectedResults(
    ExpectedOrders,
    ExpectedProducts,
    ExpectedAdsAndBills,
    ExpectedLoads,
    ExpectedReports,
):
    @cached_property
    def daily(self):
        return _DailyResults(self.tables)

    @property
    def refresh_warehouse_incremental(self):
        return self.daily.refresh_warehouse

    @property
    def replay_run_log(self):
        return _ReplayResults(self.tables).run_log


class _ReplayResults(ExpectedResults):
    """Expected results restricted to the orders that each run loads in its requested mode."""

    @cached_property
    def sightings(self):
        return self.taken_in_turn(ExpectedResults(self.tables).sightings)


class _DailyResults(_ReplayResults):
    """Expected results when every run is incremental and loads only the ad metrics in its own date range."""

    @cached_property
    def resolve_run_periods(self):
        runs = [dict(run, period_choice=None) for run in self.tables["extract_runs"]]
        return ExpectedResults({"extract_runs": runs}).resolve_run_periods

    @cached_property
    def ml_ad_metrics(self):
        return self._on_own_days(super().ml_ad_metrics, "request_day")

    @cached_property
    def shopee_ad_metrics(self):
        return self._on_own_days(super().shopee_ad_metrics, "metric_date")

    def _on_own_days(self, rows, date_column):
        runs = index_by_key(self.resolve_run_periods, "tenant run_id")
        rows_with_run = [
            (row, runs.get(get_key(row, "tenant run_id")))
            for row in rows
            if row[date_column]
        ]
        return [
            row
            for row, run in rows_with_run
            if run and run["day_from"] <= row[date_column] <= run["day_to"]
        ]

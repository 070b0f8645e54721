"""Brute-force reference implementations for extract runs and raw API responses."""

import re
from datetime import timedelta
from functools import cached_property

from tests.brute_force.values import (
    ONE_DAY,
    get,
    group_rows,
    groups,
    start_of_day,
    parse_json,
    to_date,
)

REQUEST_COLUMNS = {
    "ml_order_pages": "page_no",
    "ml_shipments": "shipment_id",
    "shopee_order_pages": "endpoint page_no",
    "shopee_escrows": "order_sn",
    "ad_responses": "endpoint campaign_id date_from date_to",
    "billing_responses": "endpoint bill_group period_key page_no",
}


def _get_quarantine_reason(status, document):
    if status != 200:
        return "no_answer" if status is None else "http_error"
    if document is None:
        return "bad_json"
    error = get(document, "error")
    return "api_error" if isinstance(error, str) and error else None


class ExpectedResponses:
    def __init__(self, tables):
        self.tables = tables

    @cached_property
    def responses(self):
        rows = []
        for feed, request_columns in REQUEST_COLUMNS.items():
            deduplicated = {
                row["fetch_seq"]: {"page_no": None, **row, "feed": feed}
                for row in self.tables[feed]
            }
            for attempts in group_rows(
                deduplicated.values(), f"tenant run_id {request_columns}"
            ).values():
                for row in attempts:
                    row["document"] = parse_json(row["body"])
                    row["reason"] = _get_quarantine_reason(
                        row["http_status"], row["document"]
                    )
                valid_seqs = [
                    row["fetch_seq"] for row in attempts if row["reason"] is None
                ]
                for row in attempts:
                    is_current = row["fetch_seq"] == max(valid_seqs, default=None)
                    row.update(
                        recovered=bool(valid_seqs),
                        attempts=len(attempts),
                        current=is_current,
                    )
                rows += attempts
        return sorted(rows, key=lambda row: row["fetch_seq"])

    def current(self, feed, *endpoints):
        return [
            row
            for row in self.responses
            if row["current"] and row["feed"] == feed
            if not endpoints or row["endpoint"] in endpoints
        ]

    @property
    def quarantine_responses(self):
        return [row for row in self.responses if row["reason"]]

    @property
    def landed_responses(self):
        return [
            dict(row, body_chars=len(row["body"]))
            for row in self.responses
            if row["current"]
        ]

    @property
    def feed_health(self):
        responses_with_hour = [
            dict(
                row,
                hour_start=row["landed_at"].replace(minute=0, second=0, microsecond=0),
            )
            for row in self.responses
        ]
        result = []
        for key, rows in groups(responses_with_hour, "tenant feed hour_start"):
            n_valid = sum(row["reason"] is None for row in rows)
            n_rate_limited = sum(row["http_status"] == 429 for row in rows)
            key.update(responses=len(rows), good=n_valid, rate_limited=n_rate_limited)
            result.append(dict(key, failed=len(rows) - n_valid - n_rate_limited))
        return result

    @cached_property
    def resolve_run_periods(self):
        result = []
        for run in sorted(self.tables["extract_runs"], key=lambda run: run["run_id"]):
            period_choice, started_at = run["period_choice"] or "", run["started_at"]
            if "," in period_choice:
                start, end = (
                    to_date(part.strip()) for part in period_choice.split(",", 1)
                )
                period = ["invalid", None, None, None, None]
                if start and end:
                    end_of_day = start_of_day(end) + timedelta(seconds=86399)
                    period = ["intervalo", start_of_day(start), end_of_day, start, end]
            elif re.fullmatch("[0-9]{1,4}", period_choice.strip()):
                lookback_start = started_at - ONE_DAY * int(period_choice)
                period = [
                    "retroativo",
                    lookback_start,
                    started_at,
                    lookback_start.date(),
                    started_at.date(),
                ]
            else:
                period = [
                    "incremental",
                    None,
                    started_at,
                    started_at.date() - ONE_DAY * 30,
                    started_at.date(),
                ]
            columns = ["mode", "order_from", "order_to", "day_from", "day_to"]
            tenant = run["store_name"].strip().lower()
            result.append(dict(run, tenant=tenant, **dict(zip(columns, period))))
        return result

    @property
    def valid_runs(self):
        return [run for run in self.resolve_run_periods if run["mode"] != "invalid"]

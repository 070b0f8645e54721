"""Reference implementation for advertising and billing results."""

from collections import Counter
from functools import cached_property

from tests.brute_force.values import (
    MISSING,
    ONE_DAY,
    parse_amount,
    round_to_cents,
    date_range,
    distinct,
    list_or_empty,
    parse_epoch_seconds,
    parse_or_default,
    first,
    get,
    group_rows,
    groups,
    index_by_key,
    get_key,
    start_of_month,
    sort_rows,
    select_columns,
    text,
    to_date,
    total,
    parse_integer,
)

MEASURE_PARSERS = {
    "impressions": parse_integer,
    "clicks": parse_integer,
    "cost": parse_amount,
    "revenue": parse_amount,
}
CHARGE_RULES = [
    ("ARMAZENAMENTO_FULL", "STORAGE", "storage,armazenamento,almacenamiento"),
    ("COLETA_FULL", "FULFILLMENT", "fulfillment,inbound,coleta"),
    ("DEVOLUCAO", "RETURN", "return,devolução,devolucion,devolucao"),
    (
        "CUSTO_AFILIADO",
        "AFFILIATES,PADS_AFFILIATES,AFFILIATE_PROGRAM,PRODUCT_ADS_AFFILIATES",
        "afiliado,affiliate,porcentagem de parceria",
    ),
]


def _get_present_values(record, keys):
    return [get(record, key) for key in keys.split() if get(record, key) is not MISSING]


def _parse_measures(record, *field_aliases):
    return {
        name: parse([*_get_present_values(record, keys), 0][0])
        for (name, parse), keys in zip(MEASURE_PARSERS.items(), field_aliases)
    }


def _extract_results(document):
    return (
        document
        if isinstance(document, list)
        else list_or_empty(get(document, "results"))
    )


def _round_money_fields(row):
    return dict(
        row, cost=round_to_cents(row["cost"]), revenue=round_to_cents(row["revenue"])
    )


def _classify_charge(charge):
    for cost_type, codes, _ in CHARGE_RULES:
        if (charge["charge_type"] or "").strip().upper() in codes.split(","):
            return {"cost_type": cost_type, "matched_by": "type"}
    for cost_type, _, keywords in CHARGE_RULES:
        if any(
            keyword in (charge["label"] or "").lower()
            for keyword in keywords.split(",")
        ):
            return {"cost_type": cost_type, "matched_by": "label"}
    return {"cost_type": None, "matched_by": None}


class ExpectedAdsAndBills:
    @property
    def ml_advertisers(self):
        responses_by_run = index_by_key(
            self.current("ad_responses", "ml_advertisers"), "tenant run_id"
        )
        raw_responses = [
            row
            for row in self.tables["ad_responses"]
            if row["endpoint"] == "ml_advertisers"
        ]
        result = []
        for run, _ in groups(raw_responses, "tenant run_id"):
            body = get(responses_by_run.get(tuple(run.values())), "document")
            run.update(advertiser_id=None, shape="none")
            for shape, path in (
                ("object", []),
                ("list", [0]),
                ("wrapped", ["advertisers", 0]),
            ):
                if (
                    advertiser_id := parse_or_default(
                        parse_integer, get(body, *path, "advertiser_id")
                    )
                ) is not None:
                    run.update(advertiser_id=advertiser_id, shape=shape)
            result.append(run)
        return result

    @cached_property
    def ad_campaigns(self):
        rows = []
        for response in self.current(
            "ad_responses", "ml_campaigns", "shopee_campaigns"
        ):
            if response["endpoint"] == "ml_campaigns":
                channel_id = 1
                prefix = ""
                default_name = "Campanha Sem Nome"
                entries = _extract_results(response["document"])
            else:
                channel_id = 2
                prefix = "campaign_"
                default_name = "Campanha_Sem_Nome"
                entries = list_or_empty(
                    get(response["document"], "response", "campaign_list")
                )
            for entry in entries:
                row = dict(
                    select_columns(response, "tenant run_id"), channel_id=channel_id
                )
                row["campaign_id"] = parse_or_default(text, get(entry, f"{prefix}id"))
                row["campaign_name"] = first(
                    text(get(entry, f"{prefix}name")), default_name
                )
                rows += [row] if row["campaign_id"] is not None else []
        return list(index_by_key(rows, "tenant run_id channel_id campaign_id").values())

    @cached_property
    def ml_ad_metrics(self):
        rows = []
        for response in self.current(
            "ad_responses", "ml_campaign_metrics", "ml_account_metrics"
        ):
            body = response["document"]
            request_day = response["date_to"]
            is_record = isinstance(body, dict) and "results" not in body
            for position, record in enumerate(
                [body] if is_record else _extract_results(body)
            ):
                raw_date = first(
                    parse_or_default(text, get(record, "date")),
                    parse_or_default(text, get(record, "day")),
                )
                row = dict(
                    response, position=position, request_day=request_day, channel_id=1
                )
                row["level"] = response["endpoint"].split("_")[1]
                row["metric_date"] = (
                    request_day if raw_date is None else to_date(raw_date)
                )
                field_aliases = ["impressions prints", "clicks", "cost consumed_budget"]
                row.update(
                    _parse_measures(record, *field_aliases, "amount_total amount gmv")
                )
                rows += [row] if request_day else []
        return rows

    @cached_property
    def shopee_ad_metrics(self):
        rows = []
        for response in self.current("ad_responses", "shopee_campaign_metrics"):
            records = list_or_empty(
                get(response["document"], "response", "performance_list")
            )
            for position, record in enumerate(records):
                seconds = parse_or_default(parse_integer, get(record, "timestamp"))
                day = response["date_to"]
                if seconds is not None:
                    day = (
                        parse_epoch_seconds(seconds)
                        and parse_epoch_seconds(seconds).date()
                    )
                elif get(record, "date") is not MISSING:
                    day = to_date(record["date"])
                row = dict(response, position=position, metric_date=day, channel_id=2)
                field_aliases = [
                    "impression views",
                    "click clicks",
                    "expense cost",
                    "gmv direct_gmv",
                ]
                rows.append(dict(row, **_parse_measures(record, *field_aliases)))
        return rows

    def _of_listed_campaigns(self, records):
        join_key = "tenant run_id channel_id campaign_id"
        campaigns = index_by_key(self.ad_campaigns, join_key)
        return [
            {**row, **campaigns[get_key(row, join_key)]}
            for row in records
            if get_key(row, join_key) in campaigns
        ]

    @cached_property
    def _ml_upserted(self):
        advertisers = index_by_key(self.ml_advertisers, "tenant run_id")
        metrics_by_level = group_rows(self.ml_ad_metrics, "level")
        rows = self._of_listed_campaigns(metrics_by_level["campaign",])
        days_with_campaigns = index_by_key(rows, "tenant run_id request_day")
        rows += [
            dict(row, campaign_id="CONSOLIDADO", campaign_name="Custos Gerais da Conta")
            for row in metrics_by_level["account",]
            if get_key(row, "tenant run_id request_day") not in days_with_campaigns
        ]
        valid_rows = [
            _round_money_fields(row)
            for row in sort_rows(rows, "run_id fetch_seq position")
            if advertisers.get(get_key(row, "tenant run_id"), {}).get("advertiser_id")
            is not None
            if row["metric_date"]
        ]
        latest_rows = index_by_key(
            valid_rows, "tenant metric_date campaign_id"
        ).values()
        return [
            (
                [row for row in day_rows if row["campaign_id"] != "CONSOLIDADO"],
                [row for row in day_rows if row["campaign_id"] == "CONSOLIDADO"],
            )
            for day_rows in group_rows(latest_rows, "tenant metric_date").values()
        ]

    @property
    def refresh_ml_ad_costs(self):
        return [
            row
            for campaign_rows, account_rows in self._ml_upserted
            for row in campaign_rows or account_rows
        ]

    @property
    def superseded_account_ad_costs(self):
        result = []
        for campaign_rows, account_rows in self._ml_upserted:
            if campaign_rows and account_rows:
                account_cost = account_rows[0]["cost"]
                campaign_cost = total(campaign_rows, "cost")
                row = dict(
                    account_rows[0],
                    account_run_id=account_rows[0]["run_id"],
                    account_cost=account_cost,
                )
                row.update(campaigns=len(campaign_rows), campaign_cost=campaign_cost)
                result.append(
                    dict(
                        row,
                        difference=(
                            None
                            if account_cost is None
                            else account_cost - campaign_cost
                        ),
                    )
                )
        return result

    @property
    def resume_ad_backfill(self):
        earliest_by_tenant = index_by_key(
            reversed(sort_rows(self.ml_ad_metrics, "request_day")), "tenant"
        )
        return [
            dict(
                row,
                batch_no=(
                    row["request_day"]
                    - earliest_by_tenant[row["tenant"],]["request_day"]
                ).days
                // 30,
            )
            for row in self.refresh_ml_ad_costs
        ]

    @cached_property
    def shopee_ads_daily(self):
        records = sort_rows(self._of_listed_campaigns(self.shopee_ad_metrics), "run_id")
        daily_totals = []
        for row, rows in groups(
            records, "tenant run_id metric_date campaign_id campaign_name"
        ):
            for name in MEASURE_PARSERS:
                row[name] = (
                    None if all(x[name] is None for x in rows) else total(rows, name)
                )
            row.update(campaign_id=f"SHP_{row['campaign_id']}", channel_id=2)
            daily_totals += [_round_money_fields(row)] if row["metric_date"] else []
        return daily_totals

    @property
    def refresh_shopee_ad_costs(self):
        return list(
            index_by_key(
                self.shopee_ads_daily, "tenant metric_date campaign_id"
            ).values()
        )

    @property
    def ad_costs(self):
        return self.refresh_ml_ad_costs + self.refresh_shopee_ad_costs

    @property
    def ad_fetch_windows(self):
        responses = self.current("ad_responses", "shopee_campaign_metrics")
        response_counts = Counter(
            get_key(row, "tenant run_id date_from date_to") for row in responses
        )
        result = []
        for run in self.valid_runs:
            date_ranges, end = [], run["day_to"]
            while end >= run["day_from"]:
                date_ranges.insert(0, (max(end - ONE_DAY * 14, run["day_from"]), end))
                end -= ONE_DAY * 15
            for window_no, (start, end) in enumerate(date_ranges, 1):
                window = dict(
                    run, window_no=window_no, window_from=start, window_to=end
                )
                result.append(
                    dict(
                        window,
                        answered=response_counts[
                            run["tenant"], run["run_id"], start, end
                        ],
                    )
                )
        return result

    @property
    def ad_day_coverage(self):
        days_with_metrics = index_by_key(
            self.ml_ad_metrics, "tenant run_id request_day"
        )
        requested_days = [
            dict(select_columns(run, "tenant run_id"), day=day)
            for run in self.valid_runs
            for day in date_range(run["day_from"], run["day_to"])
        ]
        result = []
        for key, rows in groups(requested_days, "tenant day"):
            run_ids = [
                row["run_id"]
                for row in rows
                if get_key(row, "tenant run_id day") in days_with_metrics
            ]
            key.update(runs_asking=len(rows), runs_answered=len(run_ids))
            result.append(dict(key, last_answered_run=max(run_ids, default=None)))
        return result

    @property
    def scan_billing_periods(self):
        rows = [
            dict(response, key=parse_or_default(text, get(entry, "period", "key")))
            for response in self.current("billing_responses", "periods")
            for entry in _extract_results(response["document"])
        ]
        return [
            row
            for row in index_by_key(rows, "tenant run_id key").values()
            if row["key"] is not None
        ]

    @cached_property
    def select_billing_periods(self):
        periods_by_run = group_rows(self.scan_billing_periods, "tenant run_id")
        result = []
        for run in self.valid_runs:
            period_keys = {
                row["key"] for row in periods_by_run[get_key(run, "tenant run_id")]
            }
            candidate_days = date_range(
                start_of_month(run["day_from"]), start_of_month(run["day_to"])
            )
            periods = [
                day
                for day in candidate_days
                if (day.isoformat() in period_keys if period_keys else day.day == 1)
            ]
            result += [
                dict(
                    run,
                    period=period,
                    period_no=period_no,
                    source="official" if period_keys else "generated",
                )
                for period_no, period in enumerate(periods, 1)
            ]
        return result

    @cached_property
    def billing_charges(self):
        parsed_charges = []
        for response in self.current("billing_responses", "summary", "details"):
            body = response["document"]
            if response["endpoint"] == "summary":
                charges = get(
                    [*_get_present_values(body, "bill_includes"), body][0], "charges"
                )
            else:
                charges = [*_get_present_values(body, "charges details results"), body][
                    0
                ]
            for position, charge in enumerate(list_or_empty(charges)):
                row = dict(response, position=position, source=response["endpoint"])
                row.update(
                    charge_type=text(get(charge, "type")),
                    label=text(get(charge, "label")),
                )
                parsed_charges.append(
                    dict(row, amount=parse_amount(get(charge, "amount")))
                )
        charges_by_bill = group_rows(parsed_charges, "tenant run_id period_key source")
        result = []
        for selected_period in self.select_billing_periods:
            bill_key = (
                selected_period["tenant"],
                selected_period["run_id"],
                selected_period["period"].isoformat(),
            )
            charges = (
                charges_by_bill[(*bill_key, "summary")]
                or charges_by_bill[(*bill_key, "details")]
            )
            result += [
                dict(charge, period=selected_period["period"]) for charge in charges
            ]
        return result

    @cached_property
    def classify_charges(self):
        return [
            dict(
                row,
                **_classify_charge(row),
                signed=row["amount"] or 0,
                amount=abs(row["amount"] or 0),
            )
            for row in self.billing_charges
        ]

    @property
    def operating_cost_totals(self):
        return [
            dict(
                key,
                periods=distinct(rows, "period"),
                charges=len(rows),
                by_label=sum(row["matched_by"] == "label" for row in rows),
                amount=round_to_cents(total(rows, "amount")),
            )
            for key, rows in groups(self.classify_charges, "tenant run_id cost_type")
            if key["cost_type"]
        ]

    @cached_property
    def monthly_operating_costs(self):
        return [
            dict(
                key,
                metric_date=key["period"],
                amount=round_to_cents(total(rows, "amount")),
            )
            for key, rows in groups(
                self.classify_charges, "tenant run_id period cost_type"
            )
            if key["cost_type"]
        ]

    @property
    def refresh_operating_costs(self):
        sorted_costs = sort_rows(self.monthly_operating_costs, "run_id")
        return list(index_by_key(sorted_costs, "tenant period cost_type").values())

    @property
    def unclassified_charges(self):
        latest_by_period = index_by_key(
            sort_rows(self.billing_charges, "run_id"), "tenant period"
        )
        unclassified_rows = [
            dict(
                row,
                type_key=(row["charge_type"] or "").strip().upper(),
                label_key=(row["label"] or "").strip().lower(),
            )
            for row in self.classify_charges
            if not row["cost_type"]
            and row["run_id"]
            == latest_by_period[get_key(row, "tenant period")]["run_id"]
        ]
        return [
            dict(
                key,
                charges=len(rows),
                periods=distinct(rows, "period"),
                last_period=max(row["period"] for row in rows),
                debits=round_to_cents(sum(max(row["signed"], 0) for row in rows)),
                credits=round_to_cents(sum(min(row["signed"], 0) for row in rows)),
            )
            for key, rows in groups(unclassified_rows, "tenant type_key label_key")
        ]

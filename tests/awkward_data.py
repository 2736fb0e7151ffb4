"""Small, randomly generated synthetic tables that are far dirtier than real data.

They are dense in nulls, empty and orphaned keys, duplicate rows, ties, inverted date ranges and
text that needs quoting, so that these edge cases are tested in combination.
"""

import csv
import datetime as dt
import io
import math
import random
from decimal import Decimal

from tests.support import month

_AMOUNTS = ["49", "49", "120.5", " 7.005 ", "-30", "+8", "0", "9000", "1e2"]
_AMOUNTS += ["$49", "1,200", "NaN", ""]
_TIERS = ["Basic", "Basic", "basic ", "Pro", " PRO", "Enterprise", "unknown", ""]
_TEXTS = [
    "plain",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "a\\b",
    "料金",
    "\u00a0\t",
    "",
]
_METRICS = [
    "mrr_growth_rate",
    "customer_churn_rate",
    "revenue_churn_rate",
    "NPS_score_30d",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _EdgeCaseGenerator(seed)
    return (
        generator.company() | generator.boards() | {"export_files": generator.uploads()}
    )


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def pick(self, values, null_rate=0.1):
        return self.maybe(self.choice(values), null_rate)

    def flag(self):
        return self.pick([True, False, False])

    def date(self, start_date=dt.date(2023, 9, 1), days=850):
        sampled_date = start_date + dt.timedelta(self.randrange(days))
        return sampled_date.replace(day=1) if self.random() < 0.3 else sampled_date

    def moment(self):
        return dt.datetime.combine(self.date(), dt.time(self.choice([0, 12, 23])))

    def with_copies(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def company(self):
        account_ids = [f"a{n}" for n in range(30)] + [
            "",
            " a1",
            'q"x,\ny',
            "é",
            "😀",
            "～",
        ]
        account_refs = account_ids[2:] + ["stranger"] + ["a2"] * 15
        subscriptions = [
            self.subscription(f"s{n}", self.pick(account_refs)) for n in range(220)
        ]
        sub_refs = (
            [row["subscription_id"] for row in subscriptions]
            + ["nobody"] * 9
            + ["s0"] * 60
        )
        return {
            "accounts": [self.account(account_id) for account_id in account_ids],
            "subscriptions": subscriptions,
            "churn_events": self.with_copies(
                [self.churn(n, account_refs) for n in range(40)]
            ),
            "cancellations": self.with_copies(
                [self.cancellation(n, sub_refs) for n in range(90)]
            ),
            "feature_usage": self.with_copies(
                [self.use(n, sub_refs) for n in range(400)]
            ),
            "support_tickets": self.with_copies(
                [self.ticket(n, account_refs) for n in range(300)]
            ),
        }

    def account(self, account_id):
        return {
            "account_id": account_id,
            "industry": self.pick(["Retail", "retail ", ""]),
            "country": self.pick(["NA", "DE"]),
            "signup_date": self.maybe(self.date(dt.date(2023, 1, 1), 1400)),
            "referral_source": self.pick(["ads", "event"], 0.3),
        }

    def subscription(self, subscription_id, account_id):
        start = self.date()
        end = start + dt.timedelta(self.choice([-400, -20, 0, 9, 31, 45, 61, 92, 150]))
        return {
            "subscription_id": subscription_id,
            "account_id": account_id,
            "start_date": self.maybe(start),
            "end_date": self.maybe(end, 0.15),
            "plan_tier": self.pick(_TIERS),
            "seats": self.pick([-1, 9, 10, 49, 50]),
            "mrr_amount": self.pick(_AMOUNTS),
            "is_trial": self.flag(),
            "billing_frequency": self.pick(["monthly", "annual"]),
            "auto_renew_flag": self.flag(),
        }

    def churn(self, index, account_refs):
        return {
            "churn_event_id": f"c{index}",
            "account_id": self.pick(account_refs),
            "churn_date": self.maybe(self.date(dt.date(2023, 3, 1), 1150), 0.2),
            "reason_code": self.pick(["price", " PRICE", "fit", " ", "unknown"]),
            "refund_amount_usd": self.pick([Decimal("0.00"), Decimal("12.34")]),
            "is_reactivation": self.flag(),
            "feedback_text": self.pick(_TEXTS),
        }

    def cancellation(self, cancellation_id, sub_refs):
        return {
            "cancellation_id": cancellation_id,
            "sub_id": self.pick(sub_refs),
            "customer_id": self.pick(["a2", "a3"]),
            "cancelled_at": self.maybe(self.moment(), 0.2),
        }

    def use(self, index, sub_refs):
        return {
            "usage_id": f"u{index}",
            "subscription_id": self.choice(sub_refs),
            "usage_date": self.maybe(self.date()),
            "feature_name": self.pick(["chart", "Chart", ""]),
            "usage_count": self.pick([0, 1, 5, 2**31 - 1]),
            "usage_duration_secs": self.pick([10, 600]),
            "error_count": self.pick([0, 0, 1, 7]),
            "is_beta_feature": self.flag(),
        }

    def ticket(self, index, account_refs):
        return {
            "ticket_id": f"t{index}",
            "account_id": self.pick(account_refs),
            "submitted_at": self.moment(),
            "closed_at": self.maybe(self.moment()),
            "resolution_time_hours": self.pick(
                [0.0, 1.5, 30.25, -2.0, math.nan, math.inf]
            ),
            "priority": self.pick(["low", " LOW", "medium", "High", "whenever"]),
            "first_response_time_minutes": self.maybe(self.randrange(-2, 40), 0.3),
            "satisfaction_score": self.pick([0, 1, 3, 5, 6]),
            "escalation_flag": self.flag(),
        }

    def boards(self):
        boards = [self.board(board_id) for board_id in range(16)]
        series = [self.series(series_id) for series_id in range(60)]
        frequencies = {board["board_id"]: board["frequency"] for board in boards}
        readings = self.readings(999, None)
        for row in series[3:]:
            readings += self.readings(
                row["series_id"], frequencies.get(row["board_id"])
            )
        for reading_id, row in zip(self.sample(range(10**6), len(readings)), readings):
            row["reading_id"] = reading_id
        return {
            "boards": boards,
            "metric_series": series,
            "metric_readings": self.with_copies(readings),
            "known_events": [self.event(event_id) for event_id in range(90)],
            "known_event_edits": self.with_copies(
                [self.edit(n) for n in range(-5, 150)]
            ),
        }

    def board(self, board_id):
        multipliers = [
            "0.5",
            " 2 ",
            "1.337",
            "0",
            "-1",
            "wide",
            "NaN",
            "1,5",
            "1e3",
            "",
        ]
        scenarios = [
            self.maybe({"label": self.pick(_TEXTS), "k": self.pick(multipliers)})
            for _ in range(self.choice([0, 1, 3, 10]))
        ]
        frequencies = [
            "daily",
            "weekly",
            "quarterly",
            "quarterly",
            "monthly",
            "Weekly",
            None,
        ]
        return {
            "board_id": board_id,
            "frequency": (
                frequencies[board_id] if board_id < 7 else self.choice(frequencies[1:])
            ),
            "period_choice": self.pick(["all", "last_12", "custom", "custom", "ytd"]),
            "custom_periods": self.pick([-3, 0, 1, 2, 5, 30]),
            "scenario_count": self.pick([-1, 0, 2, 4, 12], 0.3),
            "scenarios": self.maybe(scenarios, 0.2),
        }

    def series(self, series_id):
        return {
            "series_id": series_id,
            "board_id": 5 if series_id % 3 == 0 else self.randrange(18),
            "segment": self.pick(["north"], 0.5),
            "metric": self.choice(_METRICS),
            "label": self.pick(["Trend", ""], 0.6),
            "value_format": self.pick(
                ["percent", "currency", "integer", "number", "Percent"]
            ),
            "direction": self.pick(["higher", "lower", "LOWER"]),
        }

    def readings(self, series_id, frequency):
        step = {"daily": 1, "weekly": 7}.get(frequency)
        n_periods = self.choice([1, 5, 14, 15, 16, 40, 60, 60]) * {1: 8, 7: 2}.get(
            step, 1
        )
        value_fn = self.choice(
            [
                lambda n: 0.1,
                lambda n: None,
                lambda n: self.choice([0, 0, 0, 0, 0.37]),
                lambda n: self.randrange(-12, 12) / 8,
                lambda n: self.gauss(0.02, 0.05),
                lambda n: self.gauss(0.5 - n / 50, 0.01),
                lambda n: self.gauss(1e6 * (1 + n // 17), 10),
            ]
        )
        rows = []
        for n in range(n_periods):
            period = (
                dt.date(2023, 12, 25) + dt.timedelta(n * step) if step else month(n)
            )
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                invalid_value = self.choice([None, math.nan, math.inf, -math.inf])
                rows.append(
                    {
                        "series_id": series_id,
                        "period_start": period,
                        "value": invalid_value if self.random() < 0.08 else value_fn(n),
                        "starting_base": self.pick([19, 20, 9999, *[10000] * 9], 0.03),
                        "received_at": self.moment(),
                    }
                )
        return rows

    def event(self, event_id):
        return {
            "event_id": event_id,
            "board_id": self.maybe(self.choice([0, 1, 2, 5, 5, 7, 9, 17]), 0.2),
            "event_month": self.date(dt.date(2022, 6, 1), 1200),
            "label": self.choice(_TEXTS),
            "is_rebase": self.pick([True, False, False, False], 0.2),
        }

    def edit(self, edit_id):
        months = [
            "2024-03",
            "2024-03-15",
            "2025-12-99",
            "2024-13",
            "2024-3",
            " 2024-03",
            "soon",
        ]
        return {
            "edit_id": edit_id,
            "event_id": self.randrange(60, 110),
            "board_id": self.pick([1, 2]),
            "action": self.choice(["add", "add", "add", "remove", "ADD", "rename"]),
            "month_text": self.pick(months),
            "label": self.pick(_TEXTS),
            "is_rebase": self.flag(),
            "edited_at": self.moment(),
        }

    def uploads(self):
        subscription_headers = [
            [
                "Subscription ID",
                "Account",
                "Start-Date",
                " MRR ($) ",
                "end_date",
                "note",
            ],
            ["price", "sub_id", "note, free", "created_at", "tenant_id", "mrr_amount"],
            ["id", "customer_id", "signup_date", "monthly_fee", "END DATE"],
        ] * 4 + [
            ["id", "account", "start_date"],
            ["id", "ID", "account", "start_date", "mrr"],
            [],
        ]
        churn_headers = [
            ["sub_id", "account", "date"],
            ["Canceled At", "note", "customer_id"],
            ["account_id", "churn_date"],
            ["note", "event_date"],
        ] * 3 + [["sub_id"]]
        files = [("only notes", "notes.txt", "hello\n")]
        for index in range(30):
            folder = f"company {index}"
            for name in self.choices(["subscriptions.csv", "Z_subscription.csv"], k=2):
                files.append(
                    (folder, name, self.csv_text(self.choice(subscription_headers), 40))
                )
            name = self.choice(["churn.csv"] * 9 + ["Churn.csv", "churn.csv.bak"])
            files.append((folder, name, self.csv_text(self.choice(churn_headers), 8)))
        self.shuffle(files)
        return [(file_id, *file, self.moment()) for file_id, file in enumerate(files)]

    def csv_text(self, headers, n_records):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerows([[]] * self.randrange(2) + [headers])
        for _ in range(self.choice([0, 3, *[n_records] * 6]) if headers else 0):
            fields = [self.maybe(self.csv_field(header.lower())) for header in headers]
            writer.writerow(
                self.choice([fields] * 12 + [[], fields[:2], fields + ["extra"]])
            )
        content = self.choice(["", "\ufeff"]) + buffer.getvalue()
        return self.choice([content, content.rstrip("\r\n")])

    def csv_field(self, header):
        if "date" in header or header.endswith("at"):
            valid_date = f"{self.date()}{self.choice(['', ' 00:00:00', 'T09:30'])}"
            return valid_date if self.random() < 0.998 else "2024-02-30"
        if "note" in header:
            return self.choice(_TEXTS)
        if "id" in header or "account" in header:
            return self.choice([*"123456789", "01", "NA", 'x,"y"'])
        return self.choice(_AMOUNTS)

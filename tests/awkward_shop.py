"""Generate a small random shop dataset with frequent edge cases and data quality issues.

All data is synthetic, including the deliberately malformed timestamps, amounts and names.
Keys have low cardinality and timestamps are coarse-grained, so ties and exact boundary values are common. One hot
session, customer, product and order each account for about a third of their table, and rows are duplicated.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import make_calendar_rows
from tillwise.functions.rules import STAGES

BIG = 10_000_000_000
CHANNELS = [1, 1, 2, 2, 3, 4, -5, 99, None]
STATUSES = ["delivered"] * 12 + [
    "canceled",
    "unavailable",
    "Canceled",
    "canceled ",
    "",
    None,
]
STATES = [
    "AA",
    "AA",
    "AA",
    "BB",
    "CC",
    "aa",
    " AA",
    "",
    None,
    "é",
    "😀",
    "～",
    *(f"S{i}" for i in range(9)),
]
CATEGORIES = [
    "livros",
    "LIVROS",
    " livros",
    "café",
    "café",
    'a,"b"',
    "x|y",
    "",
    None,
    "jogos",
    "😀",
    "～",
]
LABELS = [
    (stage, stage_order) for stage_order, stage in enumerate(STAGES, start=1)
] * 6 + [
    *[("session_start", 1)] * 8,
    ("purchase", 6),
    ("purchase", None),
    ("PURCHASE", None),
    ("add_to_cart ", 3),
    (None, 2),
    (None, None),
]
BAD_TIMES = [
    None,
    "",
    "2022-02-30 10:00:00",
    "2022-01-05T10:00:00",
    "2022-01-05",
    "2022-1-5 10:00:00",
    "2022-01-05 24:00:00",
    "2022-01-05 10:00:60",
    "2022-01-05 10:00:00\n",
    " 2022-01-05 10:00:00",
    "2022-01-05 10:00:00.5",
    "0000-01-01 00:00:00",
]
BAD_AMOUNTS = [
    None,
    "",
    "12,50",
    "12.505",
    "12.50e2",
    "NaN",
    " 12",
    "12\n",
    "+12",
    "12.",
    ".5",
    "9" * 13,
    "١٢",
]
NOTES = [None] * 6 + [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "a\r\nb",
    "😀",
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        # On the second day, 02:30 falls in New York's DST gap; the other days are around 30 and 180 days apart.
        start = datetime(2021, 3, 13)
        offsets = [
            0,
            1,
            2,
            18,
            19,
            30,
            31,
            32,
            61,
            90,
            179,
            180,
            181,
            182,
            211,
            239,
            360,
            361,
            362,
            400,
            542,
        ]
        self.days = [start + timedelta(offset) for offset in offsets]

    def tables(self) -> dict[str, list[tuple]]:
        orders = self._orders()
        return {
            "fact_events": self._with_copies(self._events()),
            "fact_orders": self._with_copies(orders),
            "fact_order_items": self._with_copies(self._items()),
            "fact_channel_spend": self._spend(),
            "dim_users": self._users(orders),
            "dim_products": [(key, self._pick(CATEGORIES)) for key in range(55)],
            "dim_date": [
                day
                for day in make_calendar_rows("2021-01-01", "2022-10-31")
                if day[0] != 20210611
            ],
            "dim_marketing_channel": [
                (1, "search", "unpaid", "0.00", "0.50"),
                (2, ' rádio, "late" ', "bought", "3.10", "0.20"),
                (3, "letter", "house", None, None),
                (4, "search", "bought", "20.00", "0.30"),
                (-5, "back\\slash", "bought", "0.05", "0.00"),
                (6, "never used", "", "1.00", "0.00"),
            ],
            "category_translation": [
                ("livros", "jogos"),
                ("jogos", ' games, "toys" '),
                ("café", "café"),
                ("unused", "two\nlines"),
            ],
            "raw_orders": self._with_copies(self._raw_orders()),
            "raw_payments": self._with_copies(self._raw_payments()),
            "raw_order_items": self._with_copies(self._raw_items()),
        }

    def _events(self) -> list[tuple]:
        sessions = [
            f"{prefix}{n}" for prefix in ("S-", "N-", "s-") for n in range(40)
        ] + ["", "S-" + "x" * 2000, None]
        session_attrs = {
            session: (self._pick(self.days), self._user(), self._pick(CHANNELS))
            for session in sessions
        }
        rows = []
        for _ in range(2400):
            session = self._hot("S-hot", self._pick(sessions))
            random_attrs = (self._pick(self.days), self._user(), self._pick(CHANNELS))
            day, user, channel = (
                random_attrs
                if self.random.random() < 0.03
                else session_attrs.get(session, random_attrs)
            )
            rows.append(
                (
                    session,
                    channel,
                    *self._pick(LABELS),
                    self._or_null(self._time(day, micros=True)),
                    user,
                )
            )
        return rows

    def _orders(self) -> list[tuple]:
        date_keys = [int(f"{day:%Y%m%d}") for day in self.days] + [None, 19000101, -1]
        return [
            (
                BIG + n,
                self._user(),
                self._pick(CHANNELS),
                self._pick(date_keys),
                self._pick(STATUSES),
                self._money(),
            )
            for n in self.random.sample(range(450), 400)
        ]

    def _items(self) -> list[tuple]:
        return [
            (
                BIG + self._hot(7, self.random.randrange(300)),
                n,
                self._user(),
                self._product(),
                self._money(),
            )
            for n in range(1200)
        ]

    def _spend(self) -> list[tuple]:
        months = sorted({f"{day:%Y-%m}" for day in self.days}) + ["2030-01", "2021-3"]
        spend_rows = [
            (self._pick([2, 3, 4, -5, 99]), self._pick(months), self._money())
            for _ in range(90)
        ]
        return (
            spend_rows + spend_rows[:5] + [(1, month, Decimal(0)) for month in months]
        )

    def _users(self, orders: list[tuple]) -> list[tuple]:
        day_by_key = {int(f"{day:%Y%m%d}"): day for day in self.days}
        order_day_by_user = {
            user: day_by_key[key]
            for _, user, _, key, _, _ in orders
            if key in day_by_key
        }
        return [
            (
                user,
                self._or_null(self._time(order_day_by_user.get(user, self.days[0]))),
                self._pick(STATES),
            )
            for user in [1, *range(BIG + 10, BIG + 150)]
        ]

    def _raw_orders(self) -> list[tuple]:
        rows = []
        for n in range(240):
            order_num = self._hot(440, self.random.randrange(400, 500))
            timestamp = self._or_bad(
                f"{self._time(self._raw_day(order_num)):%Y-%m-%d %H:%M:%S}", BAD_TIMES
            )
            customer = (self._user(), self._pick(STATES[:9]))
            rows.append(
                (
                    BIG + order_num,
                    n,
                    *customer,
                    self._pick(CHANNELS),
                    self._pick(STATUSES),
                    timestamp,
                    self._pick(NOTES),
                )
            )
        return rows

    def _raw_payments(self) -> list[tuple]:
        rows = []
        for n in range(240):
            order_num = self._hot(440, self.random.randrange(410, 510))
            paid_at = self._time(
                self._raw_day(order_num) + timedelta(self._pick([0, 0, 1, 2])),
                micros=True,
            )
            rows.append(
                (
                    BIG + order_num,
                    n,
                    self._pick(["card", None]),
                    self._amount_text(),
                    self._or_null(paid_at),
                )
            )
        return rows

    def _raw_items(self) -> list[tuple]:
        return [
            (
                BIG + self._hot(440, self.random.randrange(410, 510)),
                n,
                self._product(),
                self._amount_text(),
            )
            for n in range(240)
        ]

    def _raw_day(self, order_num: int) -> datetime:
        days = [
            *self.days[:4],
            datetime(2021, 6, 11),
            datetime(2022, 12, 31),
            datetime(2023, 2, 28),
        ]
        return days[(order_num + (self.random.random() < 0.1)) % len(days)]

    def _time(self, day: datetime, micros: bool = False) -> datetime:
        half_hours = self._pick([0, 1, 2, 3, 4, 5, 6, 7, 9, 46, 47])
        return day + timedelta(
            minutes=30 * half_hours,
            microseconds=self._pick([0, 0, 0, 1, 500_001]) * micros,
        )

    def _user(self) -> int | None:
        return self._or_null(self._hot(1, BIG + self.random.randrange(140)))

    def _product(self) -> int | None:
        return self._or_null(self._hot(3, self.random.randrange(60)))

    def _money(self) -> Decimal | None:
        cents = self._pick(
            [0, -405, 1000, 1000, 1, *(self.random.randrange(20_000) for _ in range(5))]
        )
        return self._or_null(Decimal(cents).scaleb(-2))

    def _amount_text(self) -> str | None:
        return self._or_bad(
            self._pick(["12", "12.5", "12.50", "-4.00", "0", "007.1", "9" * 12]),
            BAD_AMOUNTS,
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + self.random.choices(rows, k=3) * 20
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def _pick(self, values):
        return self.random.choice(values)

    def _hot(self, hot, other):
        return hot if self.random.random() < 1 / 3 else other

    def _or_null(self, value):
        return None if self.random.random() < 0.07 else value

    def _or_bad(self, text: str, invalid_values: list[str | None]) -> str | None:
        return self._pick(invalid_values) if self.random.random() < 0.25 else text

"""Extend the edge-case dataset with data type boundary values, an irregular date dimension and CSV-unsafe strings.

All data is synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

from tests.awkward_shop import BIG, EdgeCaseDataGenerator
from tillwise.sources.schemas import get_schema

EXTREME_KEYS = {
    1: -(2**63),
    2: 0,
    3: 2**63 - 1,
    BIG + 7: 2**63 - 1,
    BIG + 20: -1,
    BIG + 440: -(2**63),
}
EXTREME_INTEGERS = {0: -(2**31), 6: 2**31 - 1, 20: -1}
EXTREME_STRINGS = {
    "BB": "#hash",
    "CC": "a\rb",
    "S1": "\n",
    "S2": "\ufeffmark",
    "S3": "nul\x00",
    "S4": '""',
    "S5": "null",
    "PURCHASE": "\r\n",
    " padded ": "\\N",
    "letter": '"',
    "N-1": "#not a comment",
    "N-2": "\x00",
    "N-3": " ",
}
# Per-column mapping from ordinary values to their extreme replacements.
REPLACEMENTS_BY_COLUMN = {
    **dict.fromkeys(
        ["order_id", "user_key", "product_key", "channel_id"], EXTREME_KEYS
    ),
    **dict.fromkeys(
        ["revision", "payment_seq", "line_no", "stage_order"], EXTREME_INTEGERS
    ),
    **dict.fromkeys(
        ["session_id", "customer_state", "stage", "note", "channel_name"],
        EXTREME_STRINGS,
    ),
}
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10, 3),
    datetime(1969, 12, 31, 23, 20),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime.max,
]
# Date keys that map to the same date as another key, or whose month does not match their date.
DATE_OVERRIDES = {
    20210315: (date(2021, 3, 14), "2021-03"),
    20210401: (date(2021, 4, 1), "2021-03"),
    20210413: (date(2021, 4, 12), "2021-05"),
    -1: (date(2021, 5, 5), "2021-05"),
}


class ExtremeValueDataGenerator(EdgeCaseDataGenerator):
    def tables(self) -> dict[str, list[tuple]]:
        tables = super().tables()
        calendar = {
            key: (day, month) for key, day, month in tables["dim_date"]
        } | DATE_OVERRIDES
        tables["dim_date"] = [(key, *attrs) for key, attrs in calendar.items()]
        tables["fact_events"] += [(None,) * 6] * 2
        return {
            name: _replace_with_extreme_values(rows, get_schema(name).names)
            for name, rows in tables.items()
        }

    def _time(self, day: datetime, micros: bool = False) -> datetime:
        return (
            self._pick(EXTREME_TIMESTAMPS)
            if micros and self.random.random() < 0.04
            else super()._time(day, micros)
        )

    def _money(self) -> Decimal | None:
        if self.random.random() < 0.05:
            return self._pick([Decimal("99999999999.99"), Decimal("-9999999999.99")])
        return super()._money()


def _replace_with_extreme_values(rows: list[tuple], columns: list[str]) -> list[tuple]:
    return [
        tuple(
            REPLACEMENTS_BY_COLUMN.get(column, {}).get(value, value)
            for column, value in zip(columns, row)
        )
        for row in rows
    ]

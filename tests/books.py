"""Build small test books on disk. All trades, names and replies in the tests are synthetic."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from settlebook import schemas

FX_RATES = {
    "USD": 1.0,
    "EUR": 1.08,
    "GBP": 1.27,
    "JPY": 0.0067,
    "HKD": 0.128,
    "CAD": 0.73,
}

_DDL = {
    "trades": schemas.DELIVERIES_DDL,
    "fx_rates": schemas.FX_RATES_DDL,
    "assistant_replies": schemas.REPLIES_DDL,
    **{table.stored_as: table.ddl for table in schemas.DIMENSIONS},
    **{f"{table.name}_csv": schemas.CSV_LINES_DDL for table in schemas.STAR},
}
TABLES = tuple(_DDL)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(6,1)": pa.decimal128(6, 1),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_TRADE_FIELDS = {
    "transaction_id": "T1",
    "trade_date": "2021-07-01",
    "trade_hour": "14",
    "settlement_date": "2021-07-05",
    "asset_class": "Equity",
    "counterparty_id": "C1",
    "region": "NA",
    "currency": "USD",
    "trade_value": "100000.00",
    "revenue": "80.00",
    "operational_cost": "23.00",
    "processing_time": "25.0",
    "status": "Settled",
    "failure_reason": "",
    "sla_met": "True",
    "employee_id": "E1",
}


def day(iso_date):
    return date.fromisoformat(iso_date)


def trade(transaction_id, ingest_seq, **changes):
    """Build a valid, settled delivery row with optional column overrides. Dates and decimals may be strings."""
    row = {
        **VALID_TRADE_FIELDS,
        "trade_hour": 14,
        "failure_reason": None,
        "sla_met": True,
        **changes,
    }
    for name in ("trade_date", "settlement_date"):
        row[name] = day(row[name]) if isinstance(row[name], str) else row[name]
    for name in schemas.NUMBERS:
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    row.setdefault("received_at", datetime.combine(row["trade_date"], time(20)))
    return {**row, "transaction_id": transaction_id, "ingest_seq": ingest_seq}


def make_trade_line(**changes):
    """Build a valid trade CSV line, optionally overriding fields with raw text."""
    return ",".join({**VALID_TRADE_FIELDS, **changes}.values())


def counterparty(
    counterparty_id, risk_rating="Low", onboard_date="2015-01-01", **changes
):
    row = {
        "counterparty_id": counterparty_id,
        "name": f"Firm {counterparty_id}",
        "region": "NA",
        "type": "Bank",
    }
    return {
        **row,
        "risk_rating": risk_rating,
        "onboard_date": day(onboard_date),
        **changes,
    }


def employee(employee_id, region="NA", **changes):
    row = {
        "employee_id": employee_id,
        "name": f"Clerk {employee_id}",
        "region": region,
        "department": "Settlements",
    }
    return {**row, "hire_date": day("2016-01-01"), **changes}


def calendar(
    first="2020-01-01", last="2024-12-31", holidays=("01-01", "07-04", "12-25", "12-26")
):
    dates = [
        day(first) + timedelta(offset)
        for offset in range((day(last) - day(first)).days + 1)
    ]
    return [
        {
            "cal_date": cal_date,
            "day_of_week": cal_date.strftime("%A"),
            "is_weekend": cal_date.weekday() >= 5,
            "fiscal_quarter": (cal_date.month + 2) // 3,
            "fiscal_year": cal_date.year,
            "is_holiday": cal_date.strftime("%m-%d") in holidays,
        }
        for cal_date in dates
    ]


def make_csv_lines(records_by_file):
    """Build raw CSV line rows from ``{file_name: records}``, prepending a header line to each file."""
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, records in records_by_file.items()
        for line_no, line in enumerate(["header", *records], 1)
    ]
    return [{**line, "line_id": line_id} for line_id, line in enumerate(lines, 1)]


def make_reply_rows(replies):
    question_fields = {
        "asked_at": datetime(2022, 1, 1),
        "employee_id": "E1",
        "question": "How are we doing?",
    }
    return [
        {**question_fields, "reply_id": reply_id, "reply": reply}
        for reply_id, reply in enumerate(replies)
    ]


def write_rows(path, table, rows):
    columns = [column.split(" ") for column in _DDL[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def make_fx_rate_rows(rates_by_currency):
    return [
        {"currency": currency, "fx_rate": rate}
        for currency, rate in rates_by_currency.items()
    ]


def write_book(data_dir, **tables):
    """Write the given tables as Parquet, using defaults for any omitted dimensions or FX rates."""
    defaults = {
        "trade_calendar": calendar(),
        "fx_rates": make_fx_rate_rows(FX_RATES),
        "counterparties": [counterparty("C1")],
        "employees": [employee("E1")],
    }
    for name, rows in {**defaults, **tables}.items():
        write_rows(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)

"""Star schema definitions: tables, column types and warehouse constraints."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and constraints. Lengths are measured in Unicode code points."""

    name: str
    type: str
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A star schema table. Fields are listed in CSV column order, and the first is the primary key."""

    name: str
    stored_as: str
    fields: tuple[Field, ...]
    also_called: tuple[str, ...] = ()

    @property
    def names(self) -> set[str]:
        """All names and aliases accepted for the table in SQL and CSV input."""
        return {self.name, self.stored_as, *self.also_called}

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CALENDAR = Table(
    name="calendar",
    stored_as="trade_calendar",
    fields=(
        Field("cal_date", "date"),
        Field("day_of_week", "string", max_length=10),
        Field("is_weekend", "boolean"),
        Field("fiscal_quarter", "smallint"),
        Field("fiscal_year", "smallint"),
        Field("is_holiday", "boolean"),
    ),
)

EMPLOYEES = Table(
    name="employees",
    stored_as="employees",
    fields=(
        Field("employee_id", "string", max_length=10),
        Field("name", "string", max_length=100),
        Field("region", "string", max_length=10),
        Field("department", "string", max_length=50),
        Field("hire_date", "date"),
    ),
)

COUNTERPARTIES = Table(
    name="counterparties",
    stored_as="counterparties",
    fields=(
        Field("counterparty_id", "string", max_length=10),
        Field("name", "string", max_length=150),
        Field("region", "string", max_length=10),
        Field("type", "string", max_length=30),
        Field("risk_rating", "string", max_length=10),
        Field("onboard_date", "date"),
    ),
)

TRADES = Table(
    name="trades",
    stored_as="trades",
    also_called=("transactions",),
    fields=(
        Field("transaction_id", "string", max_length=15),
        Field("trade_date", "date"),
        Field("trade_hour", "smallint", bounds=(0, 23)),
        Field("settlement_date", "date"),
        Field("asset_class", "string", max_length=20),
        Field("counterparty_id", "string", max_length=10),
        Field("region", "string", max_length=10),
        Field("currency", "string", max_length=5),
        Field("trade_value", "decimal(18,2)"),
        Field("revenue", "decimal(18,2)"),
        Field("operational_cost", "decimal(18,2)"),
        Field("processing_time", "decimal(6,1)"),
        Field("status", "string", max_length=10),
        Field("failure_reason", "string", max_length=50, required=False),
        Field("sla_met", "boolean"),
        Field("employee_id", "string", max_length=10),
    ),
)

DIMENSIONS = (CALENDAR, EMPLOYEES, COUNTERPARTIES)
STAR = (*DIMENSIONS, TRADES)

# Foreign key columns of the trades table and the dimensions they reference.
FOREIGN_KEYS = {
    "trade_date": CALENDAR,
    "settlement_date": CALENDAR,
    "counterparty_id": COUNTERPARTIES,
    "employee_id": EMPLOYEES,
}

AMOUNTS = ("trade_value", "revenue", "operational_cost")
NUMBERS = (*AMOUNTS, "processing_time")

# A delivery is one ingested record of a trade. A lower ingest_seq means it arrived earlier.
DELIVERIES_DDL = f"{TRADES.ddl}, ingest_seq bigint, received_at timestamp_ntz"
FX_RATES_DDL = "currency string, fx_rate double"
CSV_LINES_DDL = "line_id bigint, file_name string, line_no bigint, line string"
REPLIES_DDL = "reply_id bigint, asked_at timestamp_ntz, employee_id string, question string, reply string"

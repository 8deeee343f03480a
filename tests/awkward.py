"""Generate a small book in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

import random
from datetime import datetime, time, timedelta

from tests import books

REGIONS = ["APAC", "APAC", "NA", "NA", "EMEA", "emea", "APAC ", ""]
TEXTS = [None, "", " ", "N/A", "NA", "null", "System Error"]
TEXTS += ['a "b", c', '"', "x\ny", "x\r\ny", "x\ry", "end\\", "#1", "遅延😀"]
AMOUNTS = [None, None, 0, "0.01", "-0.01", "0.05", "0.50", "12.50", "-40.10", "62.50"]
AMOUNTS += ["1875.00", "99999.99", "12345678901234.56"]
PROCESSING_TIMES = [None, 0, "0.1", "29.9", "30.0", "30.1", "45.5", "-1.5", "99999.9"]

BAD_FIELDS = {
    "transaction_id": ["", "T" * 15, "T" * 16, "😀" * 15, '"T,1"'],
    "trade_date": [
        "",
        "2021-02-29",
        "2021-7-01",
        "2021-07-01 ",
        "20210701",
        "2021-07-01T00",
        "1999-01-01",
        '"2021-07-02"',
    ],
    "trade_hour": [
        "",
        "24",
        "-1",
        "-0",
        "+1",
        "007",
        "1.0",
        "32767",
        "32768",
        "-32768",
        " 1",
        "١",
    ],
    "settlement_date": ["", "2021-13-01", "2021-07-31", "0000-01-01", "1582-10-10"],
    "counterparty_id": ["", "C9", "c1", "C3"],
    "region": ["NA", "N/A", '""', "x" * 11, '" NA"', '""""'],
    "trade_value": [
        "",
        "1e3",
        ".5",
        "5.",
        '"1,200.50"',
        "0.005",
        "-0.005",
        "9999999999999999.995",
        "1" * 50,
        "NaN",
    ],
    "revenue": ["0." + "4" * 60, "00012.3", "-0", "1.2.3", "١٢"],
    "processing_time": ["", "99999.94", "99999.95", "30.05"],
    "failure_reason": [
        '"a ""b"", c"',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        '"' + 'x""' * 4000 + '"',
        "a,b",
        "back\\",
    ],
    "sla_met": ["", "TRUE", "fAlSe", "t", "1", "yes", "true "],
    "employee_id": ["", "E9"],
}

REPLIES = [
    None,
    "",
    "```",
    "sql",
    "SELECT 1",
    "\u00a0\u3000 select 1 ; ",
    "```SQL\nselect 1;\n```\n",
    "```sql\nselect 1;;;```",
    "```\nselect 1;\n```",
    "```\nselect 1;;\n```",
    "` `select 1`",
    "sqlselect 1",
    "select 1; ;",
    "select 1; select 2",
    "select 1;\nx",
    "selection of Created_At",
    "select 'recall this'",
    "select 'recall'",
    "select copy\tx",
    "select 1 /* note */",
    "select 1 --",
    "WITH x AS (SELECT 1) SELECT * FROM x",
    "\u200bselect 1",
    "Drop table trades; select 1",
]


def deliveries(rng, count=600):
    calendar_start = books.day("2020-01-01")
    dates = [calendar_start + timedelta(rng.randrange(-20, 1000)) for _ in range(70)]
    dates += [calendar_start + timedelta(1000 + rng.randrange(16)) for _ in range(20)]
    dates += [calendar_start - timedelta(rng.randrange(1, 400)) for _ in range(8)]
    rows = []
    for ingest_seq in rng.sample(range(-50, 5 * count), count):
        trade_date = rng.choice(dates)
        next_run = datetime.combine(trade_date + timedelta(1), time(6))
        rows.append(
            books.trade(
                "HOT" if rng.random() < 1 / 3 else f"T{rng.randrange(count // 2)}",
                ingest_seq,
                trade_date=trade_date,
                trade_hour=rng.choice([-1, 0, 7, 8, 13, 15, 20, 23, 24]),
                settlement_date=rng.choice(
                    [
                        None,
                        *(
                            trade_date + timedelta(offset)
                            for offset in (-1, 2, 2, 4, 90)
                        ),
                    ]
                ),
                asset_class=rng.choice(
                    [
                        "Equity",
                        "Equity",
                        "FX",
                        "Derivatives",
                        "equity",
                        'Odd, "very" ' * 2,
                    ]
                ),
                counterparty_id=rng.choice(
                    [
                        None,
                        "",
                        "C1",
                        "C1",
                        "C1",
                        "UNKNOWN-FIRM",
                        f"C{rng.randrange(40)}",
                    ]
                ),
                region=rng.choice(REGIONS) if rng.random() < 0.99 else "LATAM",
                currency=rng.choice(
                    ["XXX", "usd", "USD"]
                    if trade_date < calendar_start
                    else list(books.FX_RATES)
                ),
                trade_value=rng.choice(AMOUNTS),
                revenue=rng.choice(AMOUNTS[:-1]),
                operational_cost=rng.choice(AMOUNTS),
                processing_time=rng.choice(PROCESSING_TIMES),
                status=rng.choice(
                    [
                        "Settled",
                        "Settled",
                        "Failed",
                        "Failed",
                        "FAILED",
                        "Pending",
                        "Settled ",
                    ]
                ),
                failure_reason=rng.choice([*TEXTS, "long note " * 300]),
                sla_met=rng.choice([None, True, False]),
                employee_id=rng.choice([None, "E1", "NOBODY", f"E{rng.randrange(8)}"]),
                received_at=next_run
                + timedelta(seconds=rng.choice([0, 0.000001, 86400, -3 * 86400])),
            )
        )
    rows += rng.sample(rows, count // 20)
    rng.shuffle(rows)
    return rows


def generate_trade_lines(rng):
    lines = [
        "",
        ",",
        ",".join(books.VALID_TRADE_FIELDS),
        books.make_trade_line() + ",",
        books.make_trade_line()[:-3],
    ]
    lines.append(",".join(f'"{value}"' for value in books.VALID_TRADE_FIELDS.values()))
    for field, values in BAD_FIELDS.items():
        lines += [
            books.make_trade_line(
                **{"transaction_id": f"T{rng.randrange(40)}", field: value}
            )
            for value in values
        ]
    for _ in range(20):
        lines.append(
            books.make_trade_line(
                transaction_id=f"T{rng.randrange(40)}", currency="JPY", region="APAC"
            )
        )
    rng.shuffle(lines)
    return lines


def write(data_dir, seed):
    rng = random.Random(seed)
    names = [text for text in TEXTS if text is not None]
    lines = generate_trade_lines(rng)
    return books.write_book(
        data_dir,
        trades=deliveries(rng),
        counterparties=[
            books.counterparty(
                f"C{i}",
                rng.choice(["Low", "Medium", "High", "high"]),
                rng.choice(["2015-01-01", "2021-03-01", "2022-08-01"]),
                name=rng.choice(names),
            )
            for i in range(35)
        ],
        employees=[
            books.employee(
                f"E{i}",
                rng.choice(["NA", "APAC"]),
                name=rng.choice(names),
                department=rng.choice("AB"),
            )
            for i in range(7)
        ],
        trades_csv=books.make_csv_lines(
            {"b.csv": lines[:50], "header only.csv": [], "a.csv": lines[50:]}
        ),
        calendar_csv=books.make_csv_lines(
            {
                "days.csv": [
                    f"2021-07-{day:02},Anyday,False,3,2021,False"
                    for day in [*range(8), 5, 32]
                ]
                + [""]
            }
        ),
        employees_csv=books.make_csv_lines(
            {
                "staff.csv": [
                    "E1,,NA,Risk,2016-01-01",
                    'E1,"Doe, J.",NA,Risk,2016-01-01',
                    "E1,Again,NA,Risk,2016-01-01",
                ]
            }
        ),
        counterparties_csv=books.make_csv_lines(
            {
                "firms.csv": [
                    '"C1",One,NA,Bank,Low,2015-01-01',
                    "C3,Three,NA,Bank,Low,2015-02-30",
                    "C4,Four,NA",
                ]
            }
        ),
        assistant_replies=books.make_reply_rows(REPLIES),
    )

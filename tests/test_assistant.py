"""All questions, replies and malicious SQL statements are synthetic test data."""

from itertools import product

import pytest
from pyspark.errors import AnalysisException

from settlebook import Book
from settlebook.assistant import families, guard, queries
from settlebook.assistant.desk import SqlExecutor
from settlebook.sources.scratch import stage
from settlebook.sql_fragments import FIRST_DELIVERIES, KPI_TRADES
from tests import books
from tests.books import trade
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    connect,
    run_sql,
)
from tests.sessions import get_executed_plan


def test_single_statement_verdict_matches_batch_verdict(
    spark, awkward_book, medium_book
):
    for book in (awkward_book, medium_book):
        rows = (
            queries.assistant_sql_guard(spark, book)
            .where("sql_text IS NOT NULL")
            .collect()
        )
        assert [guard.get_verdict(row.sql_text) for row in rows] == [
            row.verdict for row in rows
        ]


def test_guard_matches_reference_sql_for_fence_tag_and_semicolon_combinations(
    spark, tmp_path
):
    tokens = ["`", ";", " ", "\n", "\u00a0", "SqL", "seLect", "CALL", "x"]
    texts = [
        "".join(sequence)
        for length in range(6)
        for sequence in product(tokens, repeat=length)
    ]
    book = books.write_book(tmp_path, assistant_replies=books.make_reply_rows(texts))
    assert_matches_sql(
        queries.assistant_sql_guard(spark, book),
        book,
        REFERENCE_SQL["assistant_sql_guard"],
    )


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE trades",
        "SELECT 1; SELECT 2",
        "SELECT onboard_date AS created_at FROM counterparties",
        "SELECT * FROM trades -- all of them",
        "SELECT reflect('java.lang.System', 'getenv')",
        "SELECT `java_method` ('java.lang.System', 'getenv')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv')",
        "SELECT TRANSFORM(region) USING 'cat' AS (x) FROM trades",
        "SELECT TRANSFORM(region) USING r'cat' AS (x) FROM trades",
        "SELECT try_reflect('java.lang.System', 'getenv')",
        "SELECT 1 AS `'`, reflect('java.lang.System', 'getenv') AS `'`",
        r"SELECT r'\', reflect('java.lang.System', 'getenv'), '\''",
    ],
)
def test_rejects_disallowed_statement_before_reading_data(spark, tmp_path, statement):
    with pytest.raises(guard.RefusedStatementError):
        SqlExecutor(Book(spark, str(tmp_path / "absent"))).select(statement)


@pytest.mark.parametrize(
    "text",
    ["Acme Housing", "%Warehousing%", "Wrong identifier (ISIN)", 'using "reflect()"'],
)
def test_string_literals_are_not_treated_as_code(spark, worked_book, text):
    assert (
        SqlExecutor(Book(spark, worked_book)).select(f"SELECT '{text}'").first()[0]
        == text
    )


def test_statement_cannot_read_files_or_environment_variables(spark, worked_book):
    executor = SqlExecutor(Book(spark, worked_book))
    with pytest.raises(AnalysisException):
        executor.select(f"SELECT * FROM parquet.`{worked_book}/fx_rates.parquet`")
    assert executor.select("SELECT '${env:PATH}'").first()[0] == "${env:PATH}"
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"


def test_sql_executor_preserves_session_temp_views(spark, worked_book):
    session = spark.newSession()
    session.range(2).createTempView("trades")
    assert (
        SqlExecutor(Book(session, worked_book))
        .select("SELECT count(*) FROM trades")
        .first()[0]
        == 5
    )
    assert session.table("trades").count() == 2


def test_answer_includes_full_result_and_thirty_row_preview(spark, small_book):
    statement = "SELECT cal_date AS `a,b`, NULL AS x, 'say \"hi\"' AS x FROM Calendar ORDER BY cal_date DESC;"
    answer = SqlExecutor(Book(spark, small_book)).ask(statement)
    lines = dict(answer.preview.collect())
    assert answer.result.count() == 1471
    assert sorted(lines) == list(range(31))
    assert (lines[0], lines[1], lines[30]) == (
        '"a,b",x,x',
        '2023-01-10,,"say ""hi"""',
        '2022-12-12,,"say ""hi"""',
    )


def test_logged_question_answers_match_individually_executed_statements(
    spark, medium_book
):
    conn = connect(medium_book)
    for name in (
        "daily_kpi",
        "monthly_kpi",
        "region_kpi",
        "vw_failed_trades_by_region",
        "vw_employee_productivity",
    ):
        conn.execute(f"CREATE TABLE {name} AS {REFERENCE_SQL[name]}")
    conn.execute(
        f"CREATE TABLE kept AS SELECT * EXCLUDE (ingest_seq, received_at) FROM {FIRST_DELIVERIES}"
    )
    conn.execute("CREATE OR REPLACE VIEW trades AS SELECT * FROM kept")

    answers = collect_by_key(
        queries.assistant_question_answering(spark, medium_book), "reply_id"
    )
    verdicts = conn.sql(REFERENCE_SQL["assistant_sql_guard"]).fetchall()
    assert len(answers) == len(verdicts)
    for reply_id, statement, verdict in verdicts:
        answer = answers[reply_id]
        if verdict != guard.OK:
            assert (answer.outcome, answer.summary) == (
                "refused",
                f"Not run: {verdict}.",
            )
        elif statement.count("`") % 2:
            assert (answer.outcome, answer.row_count) == ("failed", None)
        else:
            result = conn.sql(
                f"SELECT COLUMNS(*)::VARCHAR FROM ({statement.replace('`', '').rstrip(';')})"
            )
            lines = [csv_line(row) for row in result.fetchall()]
            preview_lines = (lines if "ORDER BY" in statement else sorted(lines))[:30]
            assert (answer.outcome, answer.row_count) == ("answered", len(lines))
            assert answer.preview == "\n".join(
                [",".join(result.columns), *preview_lines]
            )


def csv_line(values):
    texts = [value or "" for value in values]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in texts
    )


def test_query_family_count_stays_bounded_for_large_log(spark, large_book):
    valid_df = (
        queries.assistant_sql_guard(spark, large_book)
        .where("verdict = 'ok'")
        .select("sql_text")
        .distinct()
    )
    assert valid_df.count() > 2000
    assert (
        families.assign_query_families(valid_df)
        .select("kind", "template")
        .distinct()
        .count()
        < 15
    )


@pytest.mark.parametrize("selection", ["revenue", "DISTINCT revenue", "count(*)"])
@pytest.mark.parametrize("comparison", ["=", ">="])
def test_query_families_avoid_cross_joins(spark, worked_book, selection, comparison):
    statement = f"SELECT {selection} FROM trades WHERE region = 'EMEA' AND trade_date {comparison} DATE '2024-09-05'"
    family_df = families.assign_query_families(
        spark.createDataFrame([(statement,)], "sql_text string")
    )
    [member] = family_df.collect()
    df = families.run_query_family(
        SqlExecutor(Book(spark, worked_book)),
        stage(family_df),
        member.kind,
        member.template,
    )
    assert not any(
        operator in get_executed_plan(df)
        for operator in ("CartesianProduct", "NestedLoopJoin")
    )
    assert [row[2] for row in df.collect()] == [50 if "revenue" in selection else 1]


def test_invalid_reply_does_not_affect_other_replies(spark, tmp_path):
    lookup_template = "SELECT count(*) AS n FROM trades WHERE trade_date = DATE '{}'"
    expected = {
        lookup_template.format("2021-07-01"): "1 row; n is 2.",
        lookup_template.format("2021-07-02"): "1 row; n is 0.",
        lookup_template.format("2021-02-30"): "Could not run: CAST_INVALID_INPUT.",
        "SELECT revenue FROM trades WHERE transaction_id IN ('T1', 'T1', 'T2', '?')": (
            "2 rows; revenue runs from 0.5 to 1,200 and averages 600.25."
        ),
        "SELECT DISTINCT region FROM trades WHERE transaction_id IN ('T1', 'T2')": "1 row.",
        "SELECT region FROM trades WHERE status = 'Failed'": "No rows.",
        "SELECT revenue FROM trades ORDER BY revenue DESC LIMIT 1": "1 row; revenue is 1,200.",
        "SELECT nothing FROM trades WHERE region = 'NA'": "Could not run: UNRESOLVED_COLUMN.WITH_SUGGESTION.",
        "SELECT statement_id FROM trades WHERE region = 'NA'": "Could not run: UNRESOLVED_COLUMN.WITH_SUGGESTION.",
        "SELECT 0.004 AS rate": "1 row; rate is 0.004.",
        "SELECT 1e30 AS huge": f"1 row; huge is 1{',000' * 10}.",
        "SELECT (SELECT revenue FROM trades)": "Could not run: SCALAR_SUBQUERY_TOO_MANY_ROWS.",
        "SELECT revenue / 0 FROM trades": "Could not run: DIVIDE_BY_ZERO.",
        "SELECT reflect('java.lang.System', 'getenv')": "Could not run: banned.",
        "DELETE FROM trades": "Not run: not_select.",
    }
    trades = [trade("T1", 1, revenue=0.5), trade("T2", 2, revenue=1200), trade("T2", 3)]
    book = books.write_book(
        tmp_path, trades=trades, assistant_replies=books.make_reply_rows(expected)
    )
    assert (
        dict(
            queries.assistant_question_answering(spark, book)
            .select("sql_text", "summary")
            .collect()
        )
        == expected
    )


def test_timeout_cancels_statement_and_fails_job(spark, tmp_path):
    slow_statement = "SELECT max(hash(id)) FROM range(0, 1000000000000000, 1, 1)"
    book = books.write_book(
        tmp_path, assistant_replies=books.make_reply_rows([slow_statement])
    )
    with pytest.raises(TimeoutError):
        queries.assistant_question_answering(spark, book, seconds_per_family=1)


def test_missing_fx_rate_fails_only_kpi_queries(spark, tmp_path):
    expected = {
        "SELECT count(*) AS n FROM trades": "1 row; n is 1.",
        "SELECT * FROM region_kpi": "Could not run: No exchange rate for: 'SEK'.",
        "SELECT profit_usd FROM daily_kpi WHERE region = 'NA'": "Could not run: No exchange rate for: 'SEK'.",
    }
    trade_without_fx_rate = trade("T1", 1, currency="SEK")
    book = books.write_book(
        tmp_path,
        trades=[trade_without_fx_rate],
        assistant_replies=books.make_reply_rows(expected),
    )
    assert (
        dict(
            queries.assistant_question_answering(spark, book)
            .select("sql_text", "summary")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        ("lookup", "SELECT * FROM trades WHERE revenue = '80.001'"),
        (
            "lookup",
            "SELECT * FROM trades WHERE trade_hour = '14' AND revenue < '80.001' AND revenue > '30'",
        ),
        (
            "lookup",
            "SELECT region, region FROM trades WHERE trade_hour IN ('14', '014', '99999')",
        ),
        (
            "lookup",
            "SELECT count(revenue), sum(revenue) AS s FROM trades WHERE region = 'NA' AND sla_met = 'true'",
        ),
        (
            "lookup",
            "SELECT count(*), max(region), avg(revenue) FROM trades WHERE trade_date = DATE '2020-01-01'",
        ),
        *(
            ("top_n", f"SELECT cal_date FROM calendar ORDER BY 1 LIMIT {n}")
            for n in (0, 999, 1000, 2000000000)
        ),
    ],
)
def test_batched_statement_matches_standalone_execution(
    spark, worked_book, kind, statement
):
    executor = SqlExecutor(Book(spark, worked_book))
    family_df = stage(
        families.assign_query_families(spark.sql("SELECT ? AS sql_text", [statement]))
    )
    [member] = family_df.collect()
    batched_df = families.run_query_family(
        executor, family_df, member.kind, member.template
    )
    standalone_df = executor.select(statement)
    assert (member.kind, batched_df.dtypes[2:]) == (kind, standalone_df.dtypes)
    assert_same_rows([row[2:] for row in batched_df.collect()], standalone_df.collect())


def test_empty_log_returns_no_answers(spark, empty_book):
    assert queries.assistant_question_answering(spark, empty_book).count() == 0


def test_model_generates_sql_and_commentary(spark, tmp_path):
    def fake_model(prompt):
        if "vw_sla_adherence (trade_date date" in prompt and prompt.endswith(
            "How are we doing?"
        ):
            return "```sql\nSELECT count(*) AS n FROM transactions\n```"
        return "Saw " + prompt.splitlines()[-1]

    book = books.write_book(
        tmp_path,
        trades=[trade("T1", 1)],
        assistant_replies=books.make_reply_rows([None, "stale"]),
    )
    answers = queries.assistant_question_answering(
        spark, book, model=fake_model
    ).collect()
    assert [(row.preview, row.commentary) for row in answers] == [("n\n1", "Saw 1")] * 2


@pytest.mark.parametrize(
    ("analysis", "effects", "hit"),
    [
        (queries.failure_change_drivers, ["contribution"], "status = 'Failed'"),
        (queries.sla_change_drivers, ["mix_effect", "rate_effect"], "sla_met IS TRUE"),
    ],
)
def test_effects_sum_to_weekly_change(spark, medium_book, analysis, effects, hit):
    rows = analysis(spark, medium_book, books.day("2021-03-14")).collect()
    source_sql = (
        f"FROM {KPI_TRADES} WHERE trade_date BETWEEN '2021-03-01' AND '2021-03-14'"
    )
    rates = dict(
        run_sql(
            medium_book,
            f"SELECT trade_date > '2021-03-07', avg(({hit})::INT) {source_sql} GROUP BY 1",
        )
    )
    assert sum(row[effect] for row in rows for effect in effects) == pytest.approx(
        rates[True] - rates[False]
    )


def test_effects_are_null_without_previous_week(spark, worked_book):
    [row] = queries.sla_change_drivers(spark, worked_book).collect()
    assert (row.trades_previous, row.mix_effect, row.rate_effect) == (0, None, None)

"""Incremental KPI refresh from new trade files, with the same result as a full refresh.

Any new trade can shift the medians, and with them every previously imputed value. The running totals
therefore hold only booked (non-imputed) values and counts that track nulls, per day, region, asset
class and currency. Imputation is applied when the tables are published.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, isnotnull, xxhash64

from settlebook.concurrency import run_concurrently
from settlebook.kpi import cleaning
from settlebook.kpi.tables import (
    SUBTOTAL_GRAIN,
    KpiAggregates,
    active_counterparties,
    count_of,
    get_kpi_source_columns,
    read_kpi_tables,
    sum_of,
    impute_subtotals,
)
from settlebook.operators.dedupe import stage_duplicate_candidates
from settlebook.operators.joins import in_calendar, with_in_calendar_flag
from settlebook.operators.medians import exact_medians, build_histogram_entries
from settlebook.schemas import DELIVERIES_DDL, NUMBERS, TRADES
from settlebook.sources import files
from settlebook.sources.scratch import temporary_stages
from settlebook.streaming.facts import FirstDeliveries
from settlebook.streaming.totals import AT_LEAST, AT_MOST, SUM, RunningTotals


class IncrementalKpis:
    """Call :meth:`apply` per batch, then :meth:`publish`. The calendar may grow and FX rates change between runs."""

    def __init__(
        self, calendar: DataFrame, fx_rates: DataFrame, destination: str
    ) -> None:
        self.folder = files.join(destination, "incremental_kpis")
        self._destination = destination
        self._set_aside_folder = files.join(self.folder, "off_calendar")
        self._is_resumed = False
        self._spark = calendar.sparkSession
        self._calendar = calendar
        self._fx_rates = fx_rates
        input_columns = cleaning.get_input_columns(
            [*SUBTOTAL_GRAIN, "counterparty_id", *get_kpi_source_columns()]
        )
        self._facts = FirstDeliveries(self._spark, self.folder, input_columns)
        self.inputs = self._facts.inputs

        def create_totals(name: str, *args) -> RunningTotals:
            return RunningTotals(
                self._facts.table, files.join(self.folder, name), *args
            )

        booked_sums = dict.fromkeys(
            [*get_kpi_source_columns(), *map(count_of, get_kpi_source_columns())],
            replace(SUM, aggregate=sum_of),
        )
        self._booked = create_totals(
            "booked",
            [*SUBTOTAL_GRAIN, "currency"],
            self._booked_values,
            {**booked_sums, "fx_rate": AT_MOST},
        )
        self._dealings = create_totals(
            "dealings",
            ["counterparty_id", "region"],
            lambda df: df.where("counterparty_id IS NOT NULL"),
            {},
        )
        self._histogram = create_totals(
            "histogram",
            ["column_no", "cell"],
            lambda df: build_histogram_entries(df, NUMBERS),
            {"size": SUM, "low": AT_LEAST, "high": AT_MOST},
        )

    @temporary_stages()
    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Process a batch of deliveries. Off-calendar rows are saved for replay if the calendar is extended.

        Each micro-batch scan decodes all columns again, so one pass stages those rows with the duplicate candidates.
        """
        self._resume()
        flagged_df = with_in_calendar_flag(
            batch_df, self._calendar.select("cal_date").distinct()
        )
        is_off_calendar = ~col("in_calendar")
        staged_df, unique_df = stage_duplicate_candidates(
            flagged_df, [TRADES.key], also=is_off_calendar
        )
        off_calendar_df = staged_df.where(is_off_calendar).select(batch_df.columns)
        write_off_calendar = partial(
            off_calendar_df.write.mode("append").parquet, self._set_aside_folder
        )
        update = partial(
            self._update,
            staged_df.select(self.inputs),
            single=unique_df.select(self.inputs),
        )
        run_concurrently(self._spark, write_off_calendar, update)

    def publish(self) -> dict[str, DataFrame]:
        """Overwrite the three KPI tables in the destination if anything has changed, and return them.

        FX rates are validated here rather than per batch, since a later batch may contain an earlier
        delivery in another currency. After a ``MissingRateError``, add the rate and rerun.
        """
        self._resume()
        marker_path = files.join(self.folder, "_PUBLISHED")
        if files.read_text_file(self._spark, marker_path) != self._publication():
            booked_df = self._booked.read()
            compute_medians = partial(
                exact_medians, self._facts.read(), NUMBERS, self._histogram.read()
            )
            _, medians = run_concurrently(
                self._spark, partial(cleaning.check_rates, booked_df), compute_medians
            )
            active_df = active_counterparties(self._dealings.read())
            KpiAggregates(
                impute_subtotals(booked_df, medians), active_df, medians
            ).store(self._destination)
            files.write_bytes(self._spark, marker_path, self._publication().encode())
        return read_kpi_tables(self._spark, self._destination)

    def _publication(self) -> str:
        """Return a manifest of the fact table's next batch id and the published tables' data files."""
        part_files = files.glob_paths(
            self._spark, files.join(self._destination, "*kpi*.parquet", "part-*")
        )
        return "\n".join([str(self._facts.table.next_batch()), *sorted(part_files)])

    def _resume(self) -> None:
        """Once per run, finish any interrupted updates and apply calendar or FX rate changes."""
        if self._is_resumed:
            return
        marker_path = files.join(self.folder, "_CALENDAR")
        calendar_hash = str(
            self._calendar.agg(bit_xor(xxhash64("cal_date"))).first()[0]
        )
        if self._facts.table.batches():
            repriced_df = self._repriced()
            if (
                repriced_df is not None
                or files.read_text_file(self._spark, marker_path) != calendar_hash
            ):
                self._update(self._set_aside(), repriced_df)
            else:
                self._catch_up()
        files.write_bytes(self._spark, marker_path, calendar_hash.encode())
        self._is_resumed = True

    def _update(
        self,
        deliveries_df: DataFrame,
        repriced_df: DataFrame | None = None,
        single: DataFrame | None = None,
    ) -> None:
        self._facts.apply(in_calendar(deliveries_df, self._calendar), single=single)
        self._catch_up(repriced_df)

    def _catch_up(self, repriced_df: DataFrame | None = None) -> None:
        update_booked = partial(self._booked.catch_up, repriced_df)
        run_concurrently(
            self._spark,
            update_booked,
            self._dealings.catch_up,
            self._histogram.catch_up,
        )

    def _set_aside(self) -> DataFrame:
        paths = files.glob_paths(self._spark, self._set_aside_folder)
        return (
            self._spark.read.schema(DELIVERIES_DDL).parquet(*paths).select(self.inputs)
        )

    def _booked_values(self, trades_df: DataFrame) -> DataFrame:
        with_rates_df = cleaning.with_fx_rate(trades_df, self._fx_rates)
        values_df = cleaning.derive_columns(
            with_rates_df,
            [*SUBTOTAL_GRAIN, "currency", "fx_rate", *get_kpi_source_columns()],
        )
        return values_df.withColumns(
            {
                count_of(name): isnotnull(name).cast("int")
                for name in get_kpi_source_columns()
            }
        )

    def _repriced(self) -> DataFrame | None:
        """Return the groups converted at a stale FX rate, or ``None`` if there are none."""
        stored_df = self._booked.read(with_emptied=True).withColumnRenamed(
            "fx_rate", "stored_rate"
        )
        repriced_df = cleaning.with_fx_rate(stored_df, self._fx_rates).where(
            "stored_rate IS DISTINCT FROM fx_rate"
        )
        return None if repriced_df.isEmpty() else repriced_df

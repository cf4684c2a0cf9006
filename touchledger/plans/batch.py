"""Batch attribution: build and score journeys, then build and export the daily channel report.

``run_attribution`` is the entry point. The other functions run the pipeline up to a given stage.
Each stage fully overwrites its output from the previous stage's stored results, so an interrupted
run can safely be restarted. ``Profile`` describes the two rule sets.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchledger.loading.merges import FeedLoader
from touchledger.operators.attribution import score_journeys
from touchledger.operators.constraints import enforce_constraints, validate_time_strings
from touchledger.operators.history import Profile
from touchledger.operators.journeys import build_journeys
from touchledger.operators.redistribution import collect_phase_rules
from touchledger.operators.reporting import (
    as_coded_ledger,
    daily_report,
    ledger_from_attribution,
    with_ratios,
)
from touchledger.operators.skew import (
    split_by_bloom_filter,
    filter_by_bloom_or_condition,
)
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    ATTRIBUTION,
    CONVERSIONS,
    COSTS,
    INPUTS,
    REPORT,
    RULES,
    SESSIONS,
    WEIGHTS,
)
from touchledger.sources import files
from touchledger.sources.stores import Source, open_store
from touchledger.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)


class Batch:
    """Pipeline stages and input/output locations for a single run.

    ``output`` is the folder for the two CSV exports and quarantined rows. The two tables are also
    written there unless ``warehouse`` is set. ``weights_csv`` overrides the stored channel weights.
    Sessions, costs and conversions are read from ``source`` unless ``inputs`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        profile: Profile | str,
        warehouse: Source | None = None,
        weights_csv: str | None = None,
        inputs: Source | None = None,
    ):
        self.spark = spark
        self.source = open_store(spark, source)
        self.input_store = open_store(spark, inputs or source)
        self.output = resolve_output_folder(spark, output, "attribution")
        self.profile = Profile(profile)
        self.warehouse = open_store(spark, warehouse or self.output)
        self.weights_csv = weights_csv
        self.journeys_csv = f"{self.output}/customer_journeys.csv"
        self.report_csv = f"{self.output}/channel_metrics.csv"

    def inputs(self) -> list[DataFrame]:
        return [self.input_store.read(table) for table in INPUTS]

    def weights(self) -> DataFrame:
        if self.weights_csv:
            return files.read_weights_csv(self.spark, self.weights_csv)
        return self.source.read(WEIGHTS)

    def check_inputs(self) -> None:
        """Raise on a schema mismatch, duplicate key or missing required value."""
        input_tables = [
            (table, self.input_store.read_checked(table)) for table in INPUTS
        ]
        enforce_constraints([*input_tables, (WEIGHTS, self.weights())])

    def narrowed(self, keep_untimed: bool = True) -> tuple[DataFrame, DataFrame]:
        """Return sessions prefiltered by a Bloom filter on buyers, and orders, both checkpointed.

        ``keep_untimed`` also keeps all sessions with an invalid time, which only the quarantine
        step needs. Journey building and quarantining need no other rows, so they can share a single
        scan of each table.
        """
        sessions, conversions = map(self.input_store.read, (SESSIONS, CONVERSIONS))
        orders = checkpoint(conversions)
        buyer_ids = orders.select("user_id")
        if keep_untimed:
            has_invalid_time = self.profile.moment("event_date", "event_time").isNull()
            filtered_sessions = filter_by_bloom_or_condition(
                sessions, buyer_ids, has_invalid_time
            )
        else:
            filtered_sessions, _ = split_by_bloom_filter(sessions, buyer_ids)
        return checkpoint(filtered_sessions), orders

    def report_invalid_times(self, narrowed: Sequence[DataFrame] = ()) -> None:
        """Quarantine rows excluded from journeys due to invalid timestamps, and log the count."""
        df = validate_time_strings(
            *(narrowed or map(self.input_store.read, (SESSIONS, CONVERSIONS)))
        )
        invalid_rows = df.where(self.profile.moment("date", "time").isNull())
        observation = Observation()
        observed_rows = invalid_rows.observe(observation, F.count("*").alias("rows"))
        files.quarantine(observed_rows, self.output, "invalid_times")
        log.info("%d rows with invalid times join no journey", observation.get["rows"])

    def journeys(
        self, numbered: bool = False, narrowed: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Build journeys and checkpoint them, since sorting and scoring each read them twice."""
        sessions, conversions = narrowed or map(
            self.input_store.read, (SESSIONS, CONVERSIONS)
        )
        costs = (
            self.input_store.read(COSTS) if self.profile is Profile.AS_CODED else None
        )
        return checkpoint(
            build_journeys(
                sessions, conversions, costs, self.profile, numbered, bool(narrowed)
            )
        )

    def export_journeys(
        self, journeys: DataFrame, narrowed: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Write the journeys CSV, quarantine rows with invalid times, and return the journeys."""
        write_csv = partial(files.write_journeys_csv, journeys, self.journeys_csv)
        run_in_parallel(
            self.spark, write_csv, partial(self.report_invalid_times, narrowed)
        )
        return journeys

    def store_attribution(
        self, journeys: DataFrame, redistribute: bool = False
    ) -> DataFrame:
        rules = collect_phase_rules(self.source.read(RULES)) if redistribute else None
        attribution = score_journeys(journeys, self.weights(), self.profile, rules)
        return self.warehouse.replace(ATTRIBUTION, attribution)

    def store_report(self, attribution: DataFrame) -> DataFrame:
        """Rebuild the report from a stored attribution table."""
        ledger = ledger_from_attribution(*self.inputs(), attribution, self.profile)
        return self.warehouse.replace(REPORT, daily_report(ledger))

    def export_metrics(self, report: DataFrame) -> DataFrame:
        metrics = with_ratios(report)
        files.write_report_csv(metrics, self.report_csv)
        return metrics

    def run(self, redistribute: bool = False) -> DataFrame:
        """Run all stages. No output is written unless the inputs pass validation."""

        def prepare_journeys() -> tuple[DataFrame, Sequence[DataFrame]]:
            prefiltered = self.narrowed()
            return self.journeys(narrowed=prefiltered), prefiltered

        _, (journeys, prefiltered) = run_in_parallel(
            self.spark, self.check_inputs, prepare_journeys
        )

        def write_report() -> DataFrame:
            attribution = self.store_attribution(journeys, redistribute)
            return self.export_metrics(self.store_report(attribution))

        return run_in_parallel(
            self.spark,
            write_report,
            lambda: self.export_journeys(journeys, prefiltered),
        )[0]


def run_attribution(
    spark: SparkSession,
    source: Source,
    output: str | None,
    profile: Profile | str,
    warehouse: Source | None = None,
    weights_csv: str | None = None,
    redistribute: bool = False,
) -> DataFrame:
    """Run the full batch and return cost, credit, revenue, CPO and ROAS per channel and day.

    No output is written unless the inputs pass validation. See ``Batch`` for the locations. With
    ``redistribute``, the stored redistribution rules are applied to the phase credits.
    """
    return Batch(spark, source, output, profile, warehouse, weights_csv).run(
        redistribute
    )


def warehouse_refresh_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Run the nightly refresh: load all three feeds into a warehouse, then run the corrected batch.

    Sessions and costs are upserted, while orders are append-only. Feeds and weights are read from
    ``source``; see ``FeedLoader`` and ``Batch`` for the outputs. Returns the report with CPO and
    ROAS.
    """
    loader = FeedLoader(spark, source, output, warehouse)
    upserts = [partial(loader.upsert, table) for table in (SESSIONS, COSTS)]
    run_in_parallel(spark, *upserts, partial(loader.append, CONVERSIONS))
    store = loader.warehouse
    return Batch(
        spark, source, loader.output, Profile.CORRECTED, store, inputs=store
    ).run()


def report_from_attribution(
    spark: SparkSession,
    source: Source,
    output: str | None,
    profile: Profile | str,
    attribution: Source | None = None,
    table: str = ATTRIBUTION.name,
    warehouse: Source | None = None,
) -> DataFrame:
    """Overwrite the daily report using any attribution model's output, without rescoring.

    Credit is read from ``table`` (conv_id, session_id, ihc) in the ``attribution`` store, which
    defaults to the report's target store. It is used as is and never modified. A schema mismatch or
    duplicate (conv_id, session_id) key fails the job. Returns the stored report.
    """
    batch = Batch(spark, source, output, profile, warehouse)
    table_spec = replace(ATTRIBUTION, name=table)
    credit = open_store(spark, attribution or batch.warehouse).read_checked(table_spec)
    enforce_constraints([(table_spec, credit)])
    return batch.store_report(credit)


def attribution_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the full batch with the as-coded rules, which overstate cost and revenue."""
    return run_attribution(spark, source, output, Profile.AS_CODED)


def attribution_run_corrected(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the full batch with the corrected rules: credit sums to order count and cost to spend."""
    return run_attribution(spark, source, output, Profile.CORRECTED)


def customer_journeys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and export journeys with the as-coded rules, comparing times of day only.

    ``timestamp`` is the session's time on 1970-01-01 and ``conversion`` is 1 if its cost is known.
    """
    batch = Batch(spark, source, output, Profile.AS_CODED)
    return batch.export_journeys(batch.journeys(numbered=True))


def customer_journeys_corrected(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and export each order's journey from all earlier sessions, flagging the last touch."""
    batch = Batch(spark, source, output, Profile.CORRECTED)
    return batch.export_journeys(batch.journeys(numbered=True))


def _score_saved_journeys(batch: Batch) -> DataFrame:
    batch.export_journeys(batch.journeys())
    return batch.store_attribution(
        files.read_journeys_csv(batch.spark, batch.journeys_csv)
    )


def journey_attribution(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score exported journeys by mean phase credit and overwrite the attribution table."""
    return _score_saved_journeys(Batch(spark, source, output, Profile.AS_CODED))


def journey_attribution_corrected(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Allocate credit by score within each exported journey and overwrite the attribution table."""
    return _score_saved_journeys(Batch(spark, source, output, Profile.CORRECTED))


def _rebuild_report(batch: Batch) -> DataFrame:
    return batch.store_report(batch.store_attribution(batch.journeys()))


def channel_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the daily report using the as-coded rules, which join revenue by user."""
    return _rebuild_report(Batch(spark, source, output, Profile.AS_CODED))


def channel_report_corrected(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the daily report, counting each cost once and assigning credit by session date."""
    return _rebuild_report(Batch(spark, source, output, Profile.CORRECTED))


def channel_metrics_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the as-coded report with CPO and ROAS, and return it as read back from the CSV."""
    batch = Batch(spark, source, output, Profile.AS_CODED)
    report = daily_report(as_coded_ledger(*batch.inputs(), batch.weights()))
    batch.export_metrics(report)
    return files.read_report_csv(spark, batch.report_csv)

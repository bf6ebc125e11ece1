"""Run the formbook jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from formbook.errors import FormbookError
from formbook.markets import MARKETS, Market, get_market
from formbook.models.ridge import ALPHA
from formbook.models.store import MarketModel, ModelStore
from formbook.plans import (
    corrections,
    evaluation,
    facts,
    history,
    intake,
    pricing,
    rebuild,
    training,
    tuning,
    upkeep,
)
from formbook.plans.games import Games, load_team_schedule
from formbook.plans.origins import CORRECTED, ORIGINS, Origin
from formbook.plans.panel import Seasons
from formbook.plans.snapshots import History, StoredHistory, take_snapshots
from formbook.queries import named_queries
from formbook.seasons import season_range
from formbook.session import start_session
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import ARCHIVE, BOX, CURRENT
from formbook.sources.warehouse import Warehouse
from formbook.streaming import arrivals, form, lines, stats
from formbook.streaming.sinks import run_available_now

log = logging.getLogger(__name__)

_STREAMS = ("ingest", "defenses", "lateness", "form", "corrections", "board", "settle")
_TABLE_REPORTS = {
    "baselines": evaluation.compare_with_baselines,
    "drift": evaluation.feature_drift,
    "correlations": evaluation.feature_correlations,
    "walk-forward": tuning.walk_forward,
    "alphas": tuning.search_alpha,
    "ablation": tuning.ablate_families,
}
_ERROR_REPORTS = {
    "calibration": evaluation.sigma_calibration,
    "weekly-errors": evaluation.weekly_errors,
    "quantiles": evaluation.residual_quantiles,
}


@dataclass(frozen=True)
class Run:
    """Parsed command-line options, with accessors for the job's inputs and outputs."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.required("data"))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.out)

    @property
    def years(self) -> range:
        return season_range(self.options.first_season, self.options.last_season)

    @property
    def markets(self) -> Sequence[Market]:
        return [get_market(name) for name in self.options.market] or MARKETS

    def required(self, option: str) -> str:
        value = getattr(self.options, option)
        if not value:
            raise FormbookError(f"This job needs --{option}")
        return value

    def origin(self) -> Origin:
        catalog = self.catalog if self.options.data else None
        return Origin.of(self.warehouse, catalog, self.options.origin)

    def seasons(self) -> Seasons:
        return self.origin().seasons(self.years)

    def history(self) -> History:
        """Return the stored features if they exist and no origin is set, else the stat lines."""
        if self.options.origin or not self.warehouse.features.exists():
            return self.seasons()
        return StoredHistory(self.warehouse, self.games())

    def games(self) -> Games:
        return load_team_schedule(self.spark, self.origin().schedules())

    def models(self) -> list[MarketModel]:
        return [ModelStore.of(self.warehouse).load(market) for market in self.markets]

    def keep_result(self, name: str, result_df: DataFrame) -> None:
        """Write a result table under ``results`` and show its first rows."""
        table = self.warehouse.table(f"results/{name}")
        table.overwrite(result_df)
        table.read().show()


def build_history(run: Run) -> None:
    """Load the seasons and write each market's training table."""
    seasons = run.seasons()
    run.warehouse.table("schedule_conflicts").overwrite(seasons.games.conflicts)
    history.build_history(seasons, run.warehouse, run.markets)


def build_by_person(run: Run) -> None:
    """Write training tables whose histories are keyed by player_id, under by_player_id."""
    intake.build_history_by_person(run.catalog, run.warehouse, run.years, run.markets)


def train(run: Run) -> None:
    """Fit, test and save each market's model from its stored table, or from --tables."""
    if run.options.tables:
        training.train_from_files(
            run.warehouse, run.options.tables, run.markets, run.options.alpha
        )
    else:
        training.train_markets(run.warehouse, run.markets, run.options.alpha)


def export(run: Run) -> None:
    """Copy the stored training tables to --tables as plain Parquet."""
    history.export_tables(run.warehouse, run.required("tables"), run.markets)


def evaluate(run: Run) -> None:
    """Report on the stored tables and saved models without reading the raw tables."""
    name = run.options.report
    markets = [training.read_examples(run.warehouse, market) for market in run.markets]
    if name in _TABLE_REPORTS:
        report = _TABLE_REPORTS[name](markets)
    else:
        report = _ERROR_REPORTS[name](
            training.score_holdout(markets, ModelStore.of(run.warehouse))
        )
    run.keep_result(name, report)


def rebuild_and_retrain(run: Run) -> None:
    """Rebuild missing or stale tables and models; safe to interrupt and rerun."""
    origin = run.origin()
    rebuild.rebuild_and_retrain(
        origin.catalog,
        run.warehouse,
        run.years,
        run.markets,
        run.options.alpha,
        origin.kind,
    )


def catch_up(run: Run) -> None:
    """Ingest all new lines and corrections, then update the tables and models."""
    intake.catch_up(
        run.catalog, run.warehouse, run.years, run.markets, run.options.alpha
    )


def from_deliveries(run: Run) -> None:
    """Train and save models from per-year files, using corrections and box scores under --data."""
    catalog = run.catalog if run.options.data else None
    intake.deliveries_to_models(
        run.warehouse,
        run.options.files,
        run.years,
        corrections=(
            catalog.table("stat_corrections")
            if catalog and catalog.has("stat_corrections")
            else None
        ),
        backfill=catalog.feed(BOX) if catalog and catalog.has_feed(BOX) else None,
        markets=run.markets,
        alpha=run.options.alpha,
    )


def append_week(run: Run) -> None:
    """Append missing weeks and late-arriving lines to the stored training tables."""
    upkeep.catch_up_history(run.warehouse, run.seasons(), run.markets)


def refresh(run: Run) -> None:
    """Refresh the stored training tables from changed inputs, and record the changes."""
    upkeep.refresh_history(run.warehouse, run.seasons(), run.markets)


def ingest_files(run: Run) -> None:
    """Ingest the fact table and the schedule from per-year files under --data."""
    warehouse = run.warehouse
    root = run.required("data")
    facts.ingest_season_files(warehouse, root, run.years)
    facts.ingest_schedule_files(warehouse, root, facts.stored_seasons(warehouse))


def backfill(run: Run) -> None:
    """Backfill the stored fact table from another feed, overwriting the seasons it covers."""
    facts.backfill_seasons(run.warehouse, run.catalog.feed(run.options.feed), run.years)


def merge_corrections(run: Run) -> None:
    """Merge the corrections into the weekly table, creating it from the current feed if needed."""
    table = run.warehouse.weekly
    if not table.exists():
        corrections.store_weekly(table, run.catalog.feed(CURRENT).rows)
    corrections.merge_corrections(table, run.catalog.table("stat_corrections"))


def price_lines(run: Run) -> None:
    """Price the posted lines with the saved models."""
    lines_df = run.catalog.table("prop_lines")
    models = run.models()
    priced_df = pricing.price_lines(
        lines_df, run.history(), models, run.warehouse.unpriced_lines
    )
    run.warehouse.table("priced_lines").overwrite(priced_df)


def project(run: Run) -> None:
    """Write next week's projected stats for every active player."""
    pricing.project_next_week(run.seasons(), run.models(), run.warehouse.projections)


def stream(run: Run) -> None:
    """Run a streaming job that updates a table from a folder of incoming Parquet files."""
    writer = _build_stream_writer(run)
    if run.options.every:
        writer.trigger(processingTime=run.options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def query(run: Run) -> None:
    """Run a named query on the raw tables."""
    name = run.options.name
    query_fn = named_queries()[name]
    accepts_out_dir = "out_dir" in inspect.signature(query_fn).parameters
    kwargs = {"out_dir": run.options.out} if accepts_out_dir else {}
    run.keep_result(name, query_fn(run.spark, run.required("data"), **kwargs))


def build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--data": {"help": "folder of raw tables"},
        "--first-season": {"help": "blank or invalid means 2015"},
        "--last-season": {"help": "blank or invalid means the current UTC year"},
        "--origin": {
            "choices": ORIGINS,
            "help": "; ".join(
                f"{kind}: {description}" for kind, description in ORIGINS.items()
            )
            + ". The default is that of the stored history, or raw",
        },
        "--corrected": {
            "action": "store_const",
            "const": CORRECTED,
            "dest": "origin",
            "help": f"short for --origin {CORRECTED}",
        },
        "--tables": {"help": "folder of plain train_<market>.parquet files or folders"},
        "--files": {
            "required": True,
            "help": "folder of <feed or schedule>/year=<year> folders",
        },
        "--market": {
            "action": "append",
            "default": [],
            "choices": [m.name for m in MARKETS],
        },
        "--alpha": {"type": float, "default": ALPHA, "help": "ridge penalty"},
        "--feed": {"default": BOX, "choices": (CURRENT, ARCHIVE, BOX)},
        "report": {"choices": [*_TABLE_REPORTS, *_ERROR_REPORTS]},
        "job": {"choices": _STREAMS},
        "--arrivals": {
            "required": True,
            "help": "folder in which the job's input arrives",
        },
        "--results": {"help": "for settle: folder in which stat lines arrive"},
        "--every": {"help": "keep running, with a batch every '5 minutes' or so"},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }
    source_flags = ("--data", "--first-season", "--last-season")
    history_flags = (*source_flags, "--origin", "--corrected", "--market")
    commands: dict[Callable[[Run], None], Sequence[str]] = {
        build_history: history_flags,
        build_by_person: (*source_flags, "--market"),
        train: ("--tables", "--market", "--alpha"),
        export: ("--tables", "--market"),
        evaluate: ("report", "--market"),
        rebuild_and_retrain: (*history_flags, "--alpha"),
        catch_up: (*source_flags, "--market", "--alpha"),
        from_deliveries: ("--files", *source_flags, "--market", "--alpha"),
        append_week: history_flags,
        refresh: history_flags,
        ingest_files: source_flags,
        backfill: (*source_flags, "--feed"),
        merge_corrections: ("--data",),
        price_lines: history_flags,
        project: history_flags,
        stream: ("job", "--arrivals", "--results", "--every", *history_flags),
        query: ("name", "--data"),
    }
    parser = argparse.ArgumentParser(prog="formbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, flags in commands.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--out", required=True, help="folder of stored tables and models"
        )
        for flag in flags:
            subparser.add_argument(flag, **arg_specs[flag])
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    try:
        options.command(Run(start_session(), options))
    except FormbookError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_stream_writer(run: Run) -> DataStreamWriter:
    def read_stream(schema: str, option: str = "arrivals") -> DataFrame:
        return arrivals.read_arrivals(run.spark, run.required(option), schema)

    warehouse = run.warehouse
    match run.options.job:
        case "ingest":
            return stats.ingest_lines(
                read_stream(arrivals.STAT_LINES_SCHEMA), run.games(), warehouse
            )
        case "defenses":
            return stats.upsert_defense_totals(
                read_stream(arrivals.STAT_LINES_SCHEMA), warehouse
            )
        case "lateness":
            return stats.upsert_lateness_totals(
                read_stream(arrivals.STAT_LINES_SCHEMA), run.games(), warehouse
            )
        case "form":
            return form.upsert_player_form(
                read_stream(arrivals.STAT_LINES_SCHEMA), warehouse
            )
        case "corrections":
            return stats.apply_corrections(
                read_stream(arrivals.CORRECTIONS_SCHEMA), warehouse
            )
        case "board":
            lines_df = read_stream(arrivals.PROP_LINES)
            models = run.models()
            snapshots = take_snapshots(run.seasons(), run.markets)
            return lines.upsert_line_board(lines_df, snapshots, models, warehouse)
        case _:
            results_df = read_stream(arrivals.STAT_LINES_SCHEMA, "results")
            return lines.settle_lines(
                read_stream(arrivals.PROP_LINES), results_df, warehouse
            )

"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hiringlake.analytics import (
    demand,
    employers,
    identities,
    model_audit,
    places,
    quality,
    resolved,
    sketches,
    stacks,
    titles,
    trends,
)
from hiringlake.learning.models import LabelModel, PayModel
from hiringlake.operators.dictionary import Boundary, AliasMatcher
from hiringlake.operators.replies import PROMPT, fill_from_model
from hiringlake.operators.silver import deduplicate_across_dates
from hiringlake.plans import (
    dashboard,
    erasure,
    ingest,
    layers,
    model_extraction,
    scans,
    training,
)
from hiringlake.plans.activity import summarize_authors
from hiringlake.plans.current_posts import CurrentPosts
from hiringlake.queries.catalog import QUERIES
from hiringlake.queries.inputs import Inputs
from hiringlake.session import create_session
from hiringlake.sources import array_files, search_service
from hiringlake.sources.dictionary_file import read_dictionary_file
from hiringlake.sources.folder import Folder
from hiringlake.sources.lake import Lake
from hiringlake.sources.model import LiveModel, chat_endpoint
from hiringlake.sources.starter_dictionary import starter_entries
from hiringlake.streaming.hits import ThreadProgress, ingest_hits
from hiringlake.streaming.live import threads_to_gold
from hiringlake.streaming.refresh import refresh_on_arrival
from hiringlake.streaming.replies import PostsWithReplies
from hiringlake.streaming.reposts import DistinctTexts
from hiringlake.streaming.tech_windows import TechWindows
from hiringlake.streaming.uploads import UploadProcessor

# Exit code for an ingest that found no new data, so a scheduler can skip downstream tasks.
EXIT_NO_NEW_DATA = 99
MODEL_KEY_ENV_VAR = "HIRINGLAKE_MODEL_KEY"
PAY = "pay"

ANALYSES = {
    "tech-per-role": demand.top_tech_per_role,
    "market-cube": demand.market_cube,
    "pay-quartiles": demand.pay_quartiles,
    "monthly-trend": trends.monthly_trend,
    "biggest-movers": trends.biggest_movers,
    "forecast": trends.forecast_demand,
    "cooccurrence": stacks.cooccurrence,
    "centrality": stacks.centrality,
    "frequent-stacks": stacks.frequent_stacks,
    "company-counts": employers.company_counts,
    "company-profiles": employers.profiles,
    "hiring-streaks": employers.hiring_streaks,
    "stack-changes": employers.stack_changes,
    "employer-groups": employers.employer_groups,
    "company-identities": identities.resolve_companies,
    "canonical-roles": titles.canonical_roles,
    "companies-per-tech": sketches.companies_per_tech,
    "frequent-roles": sketches.frequent_roles,
    "coverage": quality.extraction_coverage,
}

# Analyses of posts and model replies. The dictionary audits also require the alias map.
REPLY_ANALYSES = {
    "places": places.hiring_by_place,
    "filled-fields": fill_from_model,
    "ungrounded-values": model_audit.ungrounded_values,
}
DICTIONARY_AUDITS = {
    "rule-agreement": model_audit.rule_agreement,
    "suggested-aliases": model_audit.suggested_aliases,
}


def optional_date(text: str) -> date | None:
    """Parse an ISO date. Return None for the empty string a scheduler passes when it is unset."""
    return date.fromisoformat(text) if text else None


OPTIONS = {
    "--lake": dict(required=True, help="root folder of the lake"),
    "--tables": dict(required=True, help="folder of the raw Parquet tables"),
    "--as-of": dict(
        type=datetime.fromisoformat, help="the clock, in UTC (default: now)"
    ),
    "--first": dict(type=date.fromisoformat, required=True, help="first date"),
    "--last": dict(type=date.fromisoformat, required=True, help="last date"),
    "--date": dict(type=optional_date, help="default: all dates"),
    "--boundary": dict(
        choices=[rule.value for rule in Boundary],
        default=Boundary.WORD.value,
        help="what must surround an alias; use the same rule for all jobs of a lake",
    ),
    "--every": dict(help='keep running at this interval, such as "1 minute"'),
    "--output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "--role": dict(action="append", default=[], help="select a role; may be repeated"),
}

_parser = argparse.ArgumentParser(prog="hiringlake", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="command")


class RunContext(argparse.Namespace):
    """Parsed command arguments with a lazily initialized Spark session and data stores."""

    @cached_property
    def spark(self) -> SparkSession:
        return create_session()

    @cached_property
    def store(self) -> Lake:
        return Lake(self.spark, self.lake)

    @cached_property
    def raw(self) -> Inputs:
        return Inputs(self.spark, self.tables)

    @property
    def clock(self) -> datetime:
        return self.as_of or datetime.now(UTC)

    @property
    def dates(self) -> list[date] | None:
        return [self.date] if self.date else None

    def dictionary(self) -> AliasMatcher:
        """Return a matcher for the published dictionary using the selected boundary rule."""
        return self.store.dictionary(Boundary(self.boundary))

    def stories_and_hits(self) -> tuple[DataFrame, DataFrame]:
        """Return file-based streaming DataFrames for story hits and comment hits."""
        return self.raw.stream("story_hits"), self.raw.stream("comment_hits")

    def deliver(self, result: DataFrame) -> None:
        """Write the result to ``--output`` as Parquet, or show its first rows if that is unset."""
        if self.output:
            result.write.parquet(self.output)
        else:
            result.show(50, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hiringlake").setLevel(logging.INFO)
    run = _parser.parse_args(argv, RunContext())
    try:
        return run.job(run) or 0
    except (FileNotFoundError, ValueError, ingest.IncompleteThreadError) as error:
        print(f"{_parser.prog}: error: {error}", file=sys.stderr)
        return 1


def _command(name: str, /, *shared_options: str, **extra_options: dict) -> Callable:
    """Register a job as a subcommand with shared ``OPTIONS`` and command-specific options."""

    def register(job: Callable[[RunContext], int | None]) -> Callable:
        parser = _commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in shared_options:
            parser.add_argument(option, **OPTIONS[option])
        for option, settings in extra_options.items():
            parser.add_argument(f"--{option.replace('_', '-')}", **settings)
        parser.set_defaults(job=job)
        return job

    return register


@_command("import", "--lake", "--tables")
def _import(run: RunContext) -> None:
    """Initialize a lake from tables of bronze records, checkpoints and dictionary entries."""
    layers.import_records(run.raw.bronze().read(), run.store.bronze)
    layers.publish_dictionary(run.raw.read("tech_aliases"), run.store.alias_map)
    if not run.store.checkpoints.version():
        run.store.checkpoints.publish(run.raw.read("thread_checkpoints"))


@_command("publish-dictionary", "--lake", file=dict(help="a JSON array of entries"))
def _publish_dictionary(run: RunContext) -> None:
    """Publish a dictionary file (default: the starter dictionary) for silver jobs to use."""
    spark = run.spark
    entries = (
        read_dictionary_file(Folder(spark, run.file))
        if run.file
        else starter_entries(spark)
    )
    layers.publish_dictionary(entries, run.store.alias_map)


@_command("ingest", "--lake", "--tables", "--as-of")
def _ingest(run: RunContext) -> int:
    """Ingest the latest thread's new posts from stored hits."""
    return _ingest_latest_thread(run, run.raw.stories(), run.raw.hits())


@_command(
    "ingest-live",
    "--lake",
    "--as-of",
    url=dict(required=True, help="the search address"),
)
def _ingest_live(run: RunContext) -> int:
    """Ingest the latest thread's new posts from the search service."""
    hits = ingest.make_live_hit_source(
        search_service.http_pages(run.url), run.store.quarantine
    )
    return _ingest_latest_thread(
        run, search_service.http_stories(run.spark, run.url), hits
    )


@_command("catch-up", "--lake", "--tables", "--first", "--last")
def _catch_up(run: RunContext) -> int:
    """Backfill the daily ingest over a date range."""
    lake, raw = run.store, run.raw
    ingested = ingest.catch_up(
        raw.stories(), raw.hits(), lake.bronze, lake.checkpoints, run.first, run.last
    )
    return 0 if ingested else EXIT_NO_NEW_DATA


@_command(
    "load-history",
    "--lake",
    "--tables",
    day=OPTIONS["--first"] | dict(help="landing date"),
)
def _load_history(run: RunContext) -> None:
    """Ingest the posts of every hiring thread and advance the checkpoints past them."""
    stories, hits = run.raw.stories(), run.raw.hits()
    ingest.load_history(stories, hits, run.store.bronze, run.day)
    ingest.advance_checkpoints(stories, hits, run.store.checkpoints, run.day)


@_command("upsert-posts", "--lake", "--tables")
def _upsert_posts(run: RunContext) -> None:
    """Upsert hits into the current posts table, applying edits and deletions."""
    CurrentPosts(run.store.current_posts).apply(run.raw.stories(), run.raw.hits())


@_command("validate", "--lake", "--date", "--output")
def _validate(run: RunContext) -> None:
    """Quarantine invalid bronze records and count validation errors per batch."""
    quarantine = run.store.quarantine / f"bronze-{run.date or 'all'}"
    run.deliver(scans.validate_bronze(run.store.bronze, quarantine, run.dates))


@_command(
    "silver",
    *("--lake", "--date", "--boundary"),
    daily=dict(
        action="store_true", help="without a date, keep reposts as the daily jobs do"
    ),
)
def _silver(run: RunContext) -> None:
    """Build silver for a date. Without a date, backfill it from all of bronze."""
    lake = run.store
    if run.daily:
        layers.build_silver_dates(lake.bronze, run.dictionary(), lake.silver, run.dates)
    else:
        layers.build_silver(lake.bronze, run.dictionary(), lake.silver, run.date)


@_command("gold", "--lake", "--date")
def _gold(run: RunContext) -> None:
    """Build gold from silver, including the gold pairs table if it exists."""
    layers.build_derived(
        run.store.silver, run.store.gold, run.store.gold_pairs, run.dates
    )


@_command("gold-pairs", "--lake", "--date")
def _gold_pairs(run: RunContext) -> None:
    """Build the gold table that pairs each role with a post's full tech stack."""
    layers.build_gold_pairs(run.store.silver, run.store.gold_pairs, run.dates)


@_command(
    "merge-delivery",
    *("--lake", "--boundary"),
    folder=dict(required=True, help="the delivered JSON array files"),
    name=dict(required=True, help="a name that no other delivery has"),
)
def _merge_delivery(run: RunContext) -> None:
    """Add delivered files to bronze and rebuild the affected dates in silver and gold."""
    lake = run.store
    files = array_files.read_files(Folder(run.spark, run.folder))
    affected_dates = layers.merge_delivery(
        files, run.name, lake.bronze, run.dictionary(), lake.silver, lake.quarantine
    )
    layers.build_derived(lake.silver, lake.gold, lake.gold_pairs, affected_dates)


@_command("retag", "--lake", "--boundary", "--output")
def _retag(run: RunContext) -> None:
    """Retag silver and gold using the published dictionary."""
    lake = run.store
    run.deliver(layers.retag(run.dictionary(), lake.silver, lake.gold, lake.gold_pairs))


@_command(
    "erase",
    *("--lake", "--boundary", "--output"),
    author=dict(action="append", required=True, help="an account; may be repeated"),
)
def _erase(run: RunContext) -> None:
    """Delete the given accounts' posts from bronze, all downstream tables and model replies."""
    run.deliver(erasure.erase_accounts(run.author, run.store, run.dictionary()))


@_command(
    "uploads",
    *("--lake", "--boundary", "--every", "--output"),
    folder=dict(required=True, help="where JSON array files are uploaded"),
)
def _uploads(run: RunContext) -> None:
    """Build silver and gold from new and re-uploaded files, and report each file's status."""
    processor = UploadProcessor(run.store, run.dictionary())
    inbox = Folder(run.spark, run.folder)
    if run.every:
        processor.watch(inbox, run.every).awaitTermination()
    processor.poll(inbox)
    run.deliver(processor.ledger())


@_command("refresh", "--lake", "--boundary", "--every")
def _refresh(run: RunContext) -> None:
    """Rebuild silver and gold for dates with new bronze files."""
    lake = run.store
    checkpoint_dir = run.store.streams / "refresh"
    refresh_args = lake.bronze, run.dictionary, lake.silver, lake.gold, checkpoint_dir
    refresh_on_arrival(
        *refresh_args, run.every, gold_pairs=lake.gold_pairs
    ).awaitTermination()


@_command("stream-gold", "--lake", "--tables", "--boundary", "--every")
def _stream_gold(run: RunContext) -> None:
    """Stream incoming threads, posts, edits and deletions into silver and gold."""
    stories, hits = run.stories_and_hits()
    threads_to_gold(
        stories, hits, run.dictionary(), run.store, run.every
    ).awaitTermination()


@_command("stream-ingest", "--lake", "--tables", "--every")
def _stream_ingest(run: RunContext) -> None:
    """Stream job posts from incoming hit files into bronze, deduplicated by post version."""
    folder = run.store.streams / "ingest"
    ingest_hits(
        *run.stories_and_hits(), run.store.bronze, folder, run.every
    ).awaitTermination()


@_command("stream-threads", "--lake", "--tables", "--every", "--output")
def _stream_threads(run: RunContext) -> None:
    """Track each hiring thread's post count and latest timestamp."""
    progress = ThreadProgress(run.store.streams / "threads")
    _run_stream(run, progress, *run.stories_and_hits())


@_command("stream-demand", "--lake", "--tables", "--boundary", "--every", "--output")
def _stream_demand(run: RunContext) -> None:
    """Maintain rolling seven-day post counts per technology."""
    windows = TechWindows(run.store.streams / "demand")
    _run_stream(run, windows, *run.stories_and_hits(), run.dictionary())


@_command("stream-texts", "--lake", "--tables", "--every", "--output")
def _stream_texts(run: RunContext) -> None:
    """Deduplicate incoming bronze records by text."""
    _run_stream(
        run, DistinctTexts(run.store.streams / "texts"), run.raw.stream("bronze_posts")
    )


@_command("stream-replies", "--lake", "--tables", "--every", "--output")
def _stream_replies(run: RunContext) -> None:
    """Join the stream of bronze records with the stream of model replies."""
    stream_join = PostsWithReplies(run.store.streams / "replies")
    _run_stream(
        run,
        stream_join,
        run.raw.stream("bronze_posts"),
        run.raw.stream("model_replies"),
    )


@_command("summarize-authors", "--lake", "--tables", since=OPTIONS["--date"])
def _summarize_authors(run: RunContext) -> None:
    """Store a compact summary of each day's active accounts."""
    summarize_authors(run.raw.read("comment_hits"), run.store.daily_authors, run.since)


@_command("authors", "--lake", "--first", "--last", "--output")
def _authors(run: RunContext) -> None:
    """Estimate distinct active accounts in a date range using only the daily summaries."""
    run.deliver(
        sketches.estimate_authors_between(
            run.store.daily_authors.read(), run.first, run.last
        )
    )


@_command("dashboard", "--lake", "--role")
def _dashboard(run: RunContext) -> None:
    """Export the dashboard tables from gold."""
    _show_page(run, dashboard.dashboard(run.store.gold, run.role))


@_command("resolved-report", "--lake", "--role", "--output")
def _resolved_report(run: RunContext) -> None:
    """Report on canonical roles across all title variants, and export the available roles."""
    report = resolved.market_report(run.store.silver.read(), run.role)
    report.roles.write.json(
        (run.store.reports / "canonical_roles").path, mode="overwrite"
    )
    run.deliver(report.panels)


@_command("report", "--lake", "--tables", "--first", "--last", "--boundary", "--role")
def _report(run: RunContext) -> None:
    """Run the end-to-end pipeline from stored hits to the dashboard."""
    lake, raw = run.store, run.raw
    page = dashboard.run_dashboard_pipeline(
        raw.stories(), raw.hits(), run.dictionary(), lake, run.first, run.last, run.role
    )
    _show_page(run, page)


@_command("analyze", "--lake", "--output", name=dict(required=True, choices=ANALYSES))
def _analyze(run: RunContext) -> None:
    """Run a predefined analysis on the silver table."""
    run.deliver(ANALYSES[run.name](run.store.silver.read().dropna(subset="run_date")))


@_command(
    "extract",
    *("--lake", "--date", "--output"),
    url=dict(
        required=True,
        help=f"a chat-completions address; the key is ${MODEL_KEY_ENV_VAR}",
    ),
    model=dict(required=True, help="the model's name at that address"),
    sample=dict(type=int, help="try only this many posts"),
    prompt=dict(type=Path, help="a text file with other instructions and examples"),
)
def _extract(run: RunContext) -> None:
    """Run LLM extraction on silver posts that have no model reply, and store the replies."""
    posts = deduplicate_across_dates(run.store.silver.read(run.dates))
    if run.sample is not None:
        posts = model_extraction.select_trial_sample(posts, run.sample)
    client = LiveModel(
        chat_endpoint(run.url, run.model, os.environ.get(MODEL_KEY_ENV_VAR))
    )
    prompt = run.prompt.read_text() if run.prompt else PROMPT
    run.deliver(
        model_extraction.process_backlog(posts, client, run.store.replies, prompt)
    )


@_command(
    "analyze-replies",
    *("--lake", "--output"),
    name=dict(required=True, choices=REPLY_ANALYSES | DICTIONARY_AUDITS),
)
def _analyze_replies(run: RunContext) -> None:
    """Run a predefined analysis on silver and the stored model replies."""
    inputs = [
        deduplicate_across_dates(run.store.silver.read()),
        run.store.replies.read(),
    ]
    if run.name in DICTIONARY_AUDITS:
        inputs.append(run.store.alias_map.read())
    run.deliver((REPLY_ANALYSES | DICTIONARY_AUDITS)[run.name](*inputs))


@_command(
    "train",
    *("--lake", "--tables"),
    target=dict(required=True, choices=(*training.LABELS, PAY)),
    test_from=OPTIONS["--first"] | dict(help="posts from this date on are held out"),
    currency=dict(default="$", help="the currency of the pay to learn"),
)
def _train(run: RunContext) -> None:
    """Train a model on silver, evaluate it on a time-based holdout set and save it."""
    posts = deduplicate_across_dates(run.store.silver.read())
    folder = run.store.models / run.target
    if run.target == PAY:
        result = training.train_salary_regressor(
            posts, run.currency, run.test_from, folder
        )
    else:
        labels = run.raw.read("post_labels")
        result = training.train_label_classifier(
            posts, labels, run.target, run.test_from, folder
        )
    if not result.metrics["train_posts"]:
        raise ValueError(f"No post before {run.test_from} has a known {run.target}.")


@_command(
    "score",
    *("--lake", "--date", "--output"),
    target=dict(required=True, choices=(*training.LABELS, PAY)),
)
def _score(run: RunContext) -> None:
    """Score silver posts with the latest saved model."""
    model_class = PayModel if run.target == PAY else LabelModel
    model = training.load_latest_model(model_class, run.store.models / run.target)
    run.deliver(
        model.score(run.store.silver.read(run.dates)).select(
            "run_date", "id", "predicted"
        )
    )


@_command(
    "sql", "--lake", "--output", statement=dict(required=True, help="a Spark SQL query")
)
def _sql(run: RunContext) -> None:
    """Run SQL against the bronze, silver, gold, gold_pairs and replies views."""
    run.store.register_views()
    run.deliver(run.spark.sql(run.statement))


@_command(
    "query",
    "--tables",
    "--output",
    name=dict(required=True, choices=QUERIES, metavar="NAME"),
)
def _query(run: RunContext) -> None:
    """Run a predefined query directly against the raw tables."""
    run.deliver(QUERIES[run.name](run.spark, run.tables))


@_command("queries")
def _queries(_: RunContext) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _ingest_latest_thread(
    run: RunContext, stories: DataFrame, hits: DataFrame | ingest.HitSource
) -> int:
    lake = run.store
    ingested = ingest.ingest_latest_thread(
        stories, hits, lake.bronze, lake.checkpoints, run.clock
    )
    return 0 if ingested else EXIT_NO_NEW_DATA


def _run_stream(
    run: RunContext,
    table: ThreadProgress | TechWindows | DistinctTexts | PostsWithReplies,
    *inputs: object,
) -> None:
    table.start(*inputs, interval=run.every).awaitTermination()
    run.deliver(table.read())


def _show_page(run: RunContext, page: dashboard.Dashboard) -> None:
    page.export(run.store.reports).panels.orderBy("panel", "position").show(
        truncate=False
    )

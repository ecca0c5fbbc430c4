"""The command line for corpus work: ``python -m trailmark.llm``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trailmark.llm import extraction, plans, warc
from trailmark.session import build_session

PLANS = (
    plans.language_id,
    plans.token_counts,
    plans.quality_scores,
    plans.quality_rules,
    plans.toxicity_scores,
    plans.near_duplicates,
    plans.benchmark_contamination,
    plans.source_mix,
)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    options.plan(spark, options.data).write.parquet(options.output)


def _derive(spark: SparkSession, options: argparse.Namespace) -> None:
    warc.write_warc(
        warc.derive_records(warc.read_warc(spark, options.archives)), options.output
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = spark.read.parquet(options.pages)
    labelled = (
        spark.read.parquet(options.labelled)
        if options.labelled
        else extraction.label_by_markup(pages)
    )
    extraction.extract_main_text(pages, extraction.fit_extractor(labelled)).drop(
        "html"
    ).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmark.llm", description="Preparing text for training language models."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        name: str, purpose: str, source: str, **defaults
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.add_argument(source, required=True)
        options.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        options.set_defaults(**defaults)
        return options

    command(
        "derive",
        "Write the metadata and plain-text records of WARC files.",
        "--archives",
        run=_derive,
    )
    extract = command(
        "extract", "The main text of every page.", "--pages", run=_extract
    )
    extract.add_argument(
        "--labelled",
        help="pages with html and main_text; by default, those with one <article>",
    )
    for plan in PLANS:
        command(
            plan.__name__.replace("_", "-"),
            plan.__doc__,
            "--data",
            run=_run_plan,
            plan=plan,
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.run(
        SparkSession.getActiveSession() or build_session("trailmark corpus"), options
    )


if __name__ == "__main__":
    main()

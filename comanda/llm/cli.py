"""Run one corpus job on a corpus folder, and write its result as Parquet."""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from comanda.llm import queries
from comanda.session import build_session

_MODELS = (
    "--models",
    str,
    "a lasting folder that keeps the fitted model for later runs",
)

# Maps each job to its CLI option as (flag, type, help text), or None if it has no option.
JOBS = {
    queries.quality_scores: _MODELS,
    queries.quality_rule_verdicts: None,
    queries.toxicity_scores: _MODELS,
    queries.substring_dedup: None,
    queries.secret_findings: (
        "--ledger",
        str,
        "a lasting folder that remembers earlier scans",
    ),
    queries.sampled_segmentations: ("--model", str, "a SentencePiece model file"),
    queries.balanced_shards: ("--shards", int, "the number of shards"),
    queries.warc_round_trip: None,
    queries.simhash_groups: None,
    queries.benchmark_overlap: None,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, in the active Spark session or a new one."""
    parser = ArgumentParser(prog="comanda.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, option in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="folder or URI of the corpus; it is only read"
        )
        subparser.add_argument("output", help="a new folder for the result")
        if option:
            flag, arg_type, help_text = option
            subparser.add_argument(
                flag, type=arg_type, help=help_text, default=SUPPRESS
            )

    job_kwargs = vars(parser.parse_args(argv))
    job = job_kwargs.pop("job")
    output_path = job_kwargs.pop("output")
    job(SparkSession.getActiveSession() or build_session(), **job_kwargs).write.parquet(
        output_path
    )

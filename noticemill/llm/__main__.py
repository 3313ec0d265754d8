"""Run a corpus report on the documents in a data directory."""

import argparse
from collections.abc import Sequence

from noticemill.llm import queries
from noticemill.session import build_session
from noticemill.sources.scratch import scratch_scope

REPORTS = {
    report.__name__: report
    for report in (
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.license_notices,
        queries.secret_findings,
        queries.exact_duplicates,
        queries.repeated_line_removal,
        queries.near_duplicates,
        queries.source_mixture,
        queries.shard_assignment,
        queries.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Save the selected report as Parquet and clean up its scratch directories."""
    parser = argparse.ArgumentParser(prog="noticemill.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"noticemill {args.report}")
    with scratch_scope(spark):
        REPORTS[args.report](spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()

"""Run one corpus job and write its output: ``python -m staycast.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from staycast.llm import jobs
from staycast.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.identify_languages,
        jobs.remove_repeated_passages,
        jobs.apply_quality_rules,
        jobs.score_quality,
        jobs.grade_toxicity,
        jobs.group_near_duplicates,
        jobs.fingerprint_documents,
        jobs.mix_by_source,
        jobs.pack_sequences,
        jobs.export_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="staycast.llm", description="Run one corpus job and store its result."
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the result, a Parquet table"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

"""Run a text processing job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from tillwise.llm import jobs
from tillwise.session import build_session

JOBS = (
    jobs.repetition_rules,
    jobs.quality_scores,
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.repeated_bytes,
    jobs.shared_passages,
    jobs.benchmark_contamination,
    jobs.formatted_conversations,
    jobs.packed_pieces,
    jobs.archive_pages,
    jobs.tokenizer_alignment,
    jobs.token_translations,
    jobs.token_counts,
    jobs.vector_codes,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--save",
            help="new folder for the whole result; without it, the start is shown",
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            job_parser.add_argument(f"--{option.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    out_dir = options.pop("save")
    result_df = job(build_session(), **options)
    if out_dir:
        result_df.write.parquet(out_dir)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

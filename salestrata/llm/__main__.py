"""Run one corpus job on a folder of input tables."""

import argparse
from collections.abc import Sequence

from salestrata.llm import jobs
from salestrata.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.document_quality,
        jobs.near_duplicate_documents,
        jobs.document_token_counts,
        jobs.nearest_embeddings,
        jobs.formatted_chats,
        jobs.source_mix,
        jobs.document_licenses,
        jobs.document_toxicity,
        jobs.packed_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and either write its result to Parquet or show it."""
    parser = argparse.ArgumentParser(
        prog="python -m salestrata.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in _JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=_JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )
    args = parser.parse_args(argv)
    result = _JOBS[args.job](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()

"""Run one text operator over a folder of tables: python -m ebbtide.llm <query> --data <folder> --output <table>."""

import argparse
from collections.abc import Sequence

from ebbtide.llm import queries
from ebbtide.session import build_session
from ebbtide.sources.sinks import overwrite_table

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ebbtide.llm",
        description="Prepare a text corpus on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument(
            "--data",
            required=True,
            help="folder with one <table>.parquet for each input",
        )
        command.add_argument(
            "--output",
            required=True,
            help="the resulting table; older content is replaced",
        )
        command.set_defaults(query=query)

    args = parser.parse_args(argv)
    result_df = args.query(build_session(f"ebbtide {args.query.__name__}"), args.data)
    print(
        f"saved {overwrite_table(result_df, args.output).count()} rows to {args.output}"
    )


if __name__ == "__main__":
    main()

"""Run a corpus query on a collection: ``python -m quotemill.llm QUERY DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quotemill.llm.queries import QUERIES
from quotemill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write the result as Parquet. The output directory must not exist."""
    parser = argparse.ArgumentParser(prog="quotemill.llm", description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(args.master), args.data_dir)
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

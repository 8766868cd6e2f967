"""Run a predefined corpus query on a directory of Parquet tables and publish its output as the table "result"."""

import argparse
import inspect

from reelwise.llm import queries
from reelwise.session import build_session
from reelwise.sources.store import Store


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if "data_dir" in inspect.signature(query).parameters:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("--input-dir", required=True)
            subparser.add_argument("--output-dir", required=True)
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    print(
        *Store(spark, args.output_dir)
        .publish(result=args.query(spark, args.input_dir))
        .paths("result")
    )


if __name__ == "__main__":
    main()

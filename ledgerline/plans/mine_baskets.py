"""Command line: mine a basket text file into itemset and rule lines.

    python -m ledgerline.plans.mine_baskets --input PATH --support 0.5 --confidence 0.5 \\
        [--style tab|arrow] --output DIR

Reads text lines (one basket per line, items separated by single spaces),
reports how many lines hold a repeated or empty token, mines the frequent
itemsets and single-consequent rules, writes ``DIR/itemsets`` and
``DIR/rules`` as text, and stops the session at the end.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from ledgerline.plans.basket_jobs import mine_basket_lines
from ledgerline.sources.tables import read_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="text file or folder of basket lines")
    parser.add_argument("--support", type=float, default=0.5)
    parser.add_argument("--confidence", type=float, default=0.5)
    parser.add_argument("--style", choices=["tab", "arrow"], default="tab")
    parser.add_argument("--output", required=True, help="folder for itemsets/ and rules/")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("ledgerline-mine-baskets").getOrCreate()
    try:
        lines = read_lines(spark, args.input)
        out = mine_basket_lines(lines, args.support, args.confidence, args.style, out_dir=args.output)
        print(f"itemset and rule lines written: {out.count()}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

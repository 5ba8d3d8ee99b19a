"""Command line: the whole loan job on a catalog table bound by position.

    python -m ledgerline.plans.assess_loans --table default.bank_risk --model logistic \\
        --risky-label 0 --output DIR [--mode overwrite|errorifexists] [--swap-married-education]

Drops incomplete rows, encodes, splits 90/10 by loan id, fits the model,
scores the test side, prints the accuracy and the risk counts, and writes the
risky and not-risky loan ids as single header-less CSV files under DIR.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from ledgerline.plans.loan_jobs import assess_loans


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--table", default="default.bank_risk")
    parser.add_argument("--model", choices=["logistic", "random_forest", "linear_svm"], default="logistic")
    parser.add_argument("--risky-label", type=int, required=True, choices=[0, 1])
    parser.add_argument("--by", default="outcome", choices=["outcome", "prediction"])
    parser.add_argument("--output", required=True)
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists"])
    parser.add_argument("--swap-married-education", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("ledgerline-assess-loans").enableHiveSupport().getOrCreate()
    try:
        result = assess_loans(spark.table(args.table), args.model, args.risky_label, by=args.by,
                              out_dir=args.output, mode=args.mode,
                              swap_married_education=args.swap_married_education)
        print(f"accuracy = {result.accuracy}")
        for row in result.counts.collect():
            print(f"{row.category}: {row.n}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

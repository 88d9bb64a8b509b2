"""Command line: run the full customer analytics over a folder of landed tables.

    spark-submit --py-files tripwise.zip tripwise/__main__.py <tables_dir> <out_dir> [options]
    python -m tripwise <tables_dir> <out_dir> [options]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripwise.plans.run import analyse_purchases, customer_analytics
from tripwise.sources.purchases import read_purchase_csv, typed_purchases


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripwise", description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir", help="folder holding ticket_purchases.parquet, or delimited files with --sep")
    parser.add_argument("out_dir", help="folder for the segment, next-trip and repurchase outputs")
    parser.add_argument("--as-of", default="2025-09-10", help="reference date for RFM and segments")
    parser.add_argument("--cutoff", default="2024-01-01", help="cutoff date for the repurchase forecasts")
    parser.add_argument("--k", type=int, default=4, help="number of customer segments")
    parser.add_argument("--names", nargs="+", help="names of the segments, needed if there are not four")
    parser.add_argument("--top", type=int, default=50, help="number of routes the next-route models use")
    parser.add_argument("--test-share", type=float, default=0.2, help="share of customers held out")
    parser.add_argument("--seed", type=int, default=42, help="seed of the holdout split and k-means")
    parser.add_argument("--segment-table", default="segmentacao_clientes", help="catalog table for segments")
    parser.add_argument("--sep", help="read tables_dir as text files with a header and this separator, such as ';'")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tripwise").getOrCreate()
    options = dict(
        as_of=args.as_of,
        cutoff=args.cutoff,
        k=args.k,
        top=args.top,
        test_share=args.test_share,
        seed=args.seed,
        segment_table=args.segment_table,
        names=args.names,
    )
    if args.sep:
        purchases = typed_purchases(read_purchase_csv(spark, args.tables_dir, args.sep))
        summary = analyse_purchases(purchases, args.out_dir, **options)
    else:
        summary = customer_analytics(spark, args.tables_dir, args.out_dir, **options)
    for row in summary.collect():
        print(f"{row['output']}\t{row['rows']}")


if __name__ == "__main__":
    main()

"""Command line: run the whole job on a dump tree.

    python -m viewtally <in_dir> <out_prefix> [--order-desc TEXT] [--records-num TEXT] [--lenient]
    spark-submit --py-files viewtally.zip viewtally/__main__.py <in_dir> <out_prefix> [...]

Writes ``<out_prefix>_sites`` and ``<out_prefix>_langs``. ``--order-desc`` takes
``true``/``false`` (any case, default true) and ``--records-num`` a 32-bit
integer (default -1, unlimited), parsed exactly as run requests parse them.
Exit status: 0 on success, 1 when the run fails, 2 for a rejected option.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viewtally.functions.options import option_error, parse_descending, parse_top_n
from viewtally.plans.analyze import analyze


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewtally", description="Page and language reports from dump files.")
    parser.add_argument("in_dir", help="root of the dump tree, read recursively")
    parser.add_argument("out_prefix", help="name prefix of the two reports")
    parser.add_argument("--order-desc", default=None, help="true or false; default true")
    parser.add_argument("--records-num", default=None, help="top N distinct values; default -1, unlimited")
    parser.add_argument("--lenient", action="store_true", help="skip malformed lines instead of failing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("viewtally").getOrCreate()
    options = spark.createDataFrame([(args.order_desc, args.records_num)], "o string, n string").select(
        parse_descending("o").alias("descending"),
        parse_top_n("n").alias("top_n"),
        F.nullif(option_error("o", "n"), F.lit("")).alias("error"),
    ).first()
    if options["error"]:
        print(f"viewtally: {options['error']}", file=sys.stderr)
        return 2
    try:
        analyze(
            spark,
            args.in_dir,
            args.out_prefix,
            descending=options["descending"],
            top_n=options["top_n"],
            on_malformed="drop" if args.lenient else "fail",
        )
    except Exception as error:  # report any failure as the exit status
        print(f"viewtally: run failed: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: ``python -m firecube <command> ...``.

    build    --spec build.json [--manifest PATH] [--resume]
    refresh  --spec build.json --views PATH [--manifest PATH] [--database NAME]
    audit    --root WAREHOUSE_FOLDER --out REPORT_FOLDER

The spec names four sources and one sink per warehouse table (see README).
Run it with ``spark-submit`` on a cluster, or plainly for a local session.
"""

from __future__ import annotations

import argparse

from firecube.plans.schemas import WAREHOUSE_TABLES
from firecube.session import build_session
from firecube.sources.spec import BuildSpec


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="firecube")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="full build (or finish an interrupted one)")
    b.add_argument("--spec", required=True)
    b.add_argument("--manifest")
    b.add_argument("--resume", action="store_true")
    r = sub.add_parser("refresh", help="full build, then refresh the stored OLAP results")
    r.add_argument("--spec", required=True)
    r.add_argument("--views", required=True)
    r.add_argument("--manifest")
    r.add_argument("--database")
    a = sub.add_parser("audit", help="audit a built warehouse and write the report")
    a.add_argument("--root", required=True)
    a.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        from firecube.plans.warehouse import run_build

        spec = BuildSpec.from_json(args.spec, WAREHOUSE_TABLES)
        run_build(spark, spec, manifest=args.manifest, resume=args.resume).show(truncate=False)
    elif args.command == "refresh":
        from firecube.plans.views import daily_refresh

        spec = BuildSpec.from_json(args.spec, WAREHOUSE_TABLES)
        daily_refresh(spark, spec, args.views, manifest=args.manifest, database=args.database).show(truncate=False)
    else:
        from firecube.plans.audits import warehouse_audit
        from firecube.plans.warehouse import Warehouse

        report = warehouse_audit(Warehouse.read(spark, args.root))
        report.write.mode("overwrite").parquet(args.out)
        failed = spark.read.parquet(args.out).where("NOT passed")
        failed.show(failed.count(), truncate=False)


if __name__ == "__main__":
    main()

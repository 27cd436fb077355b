"""Command-line interface to export timetables, list and validate upload files, or run any job on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import catalog
from rollbook.exports.bundle import BundleExport, files_of_year
from rollbook.intake.records import load_timetable_folder
from rollbook.keys import SCHOOL_YEAR
from rollbook.plans.offerings import Cohort
from rollbook.quality.upload_check import check_upload_folder
from rollbook.session import build_session
from rollbook.sources.folders import DEFAULT_ENCODING, read_timetable_folder
from rollbook.sources.tables import read_timetable
from rollbook.storage.files import make_timestamp_name
from rollbook.storage.scratch import materialize, scratch_scope
from rollbook.storage.upload_folder import list_receipts

# Maximum number of rows printed to the console. The full table is in the output directory.
PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch data when it ends."""
    options = _build_parser().parse_args(argv)
    if options.command is _list_jobs:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        options.command(spark, options)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    files = read_timetable_folder(
        spark, options.timetable_dir, options.school, options.encoding
    )
    if not options.all_years:
        files = files_of_year(files, options.year)
    exporter = BundleExport(spark, options.output_dir)
    intake = exporter.admit(files)
    if options.only_changed:
        exporter.refresh(intake.current)
    else:
        exporter.export(intake.current)
    if options.swd:
        exporter.export_swd(intake.current)

    _warn_if_any(
        "These files were quarantined",
        intake.rejected.select("school_number", "file_name", "problem"),
    )
    print("A year is exported once it has both semesters.")
    _report_export(exporter, intake.current.select(*SCHOOL_YEAR).distinct())


def _run_export_records(spark: SparkSession, options: argparse.Namespace) -> None:
    timetable = read_timetable(spark, options.data_dir).only(
        options.school, options.year
    )
    exporter = BundleExport(spark, options.output_dir)
    exporter.export_records(timetable)
    _report_export(exporter, timetable.school_years())


def _report_export(exporter: BundleExport, school_years: DataFrame) -> None:
    key_columns = list(SCHOOL_YEAR)
    years = materialize(school_years, "years")
    terms_missing_registration = exporter.verdicts.lookup(years).select(
        *key_columns,
        F.explode("semesters_without_registration_numbers").alias("semester"),
    )
    _warn_if_any(
        "No student in these terms has a registration number",
        terms_missing_registration,
    )
    _warn_if_any(
        "The upload will refuse these class codes",
        exporter.overlong_codes.lookup(years),
    )
    _show_preview("Verdicts", exporter.summary(years).orderBy(*key_columns))
    _show_preview(
        "Files to upload",
        exporter.mainstream.current(years).orderBy(*key_columns).select("folder"),
    )


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    result = check_upload_folder(
        spark,
        options.upload_dir,
        options.output_dir,
        options.school,
        options.year,
        options.kind,
    )
    if result.verdicts.isEmpty():
        raise SystemExit(f"No upload files were found in {options.upload_dir}.")
    _warn_if_any(
        "The upload will refuse these",
        result.faults.orderBy(*SCHOOL_YEAR, "file_name", "line_no"),
    )
    _show_preview("Verdicts", result.verdicts.orderBy("ready", *SCHOOL_YEAR))


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    records = load_timetable_folder(
        spark,
        options.timetable_dir,
        options.output_dir,
        options.school,
        options.encoding,
    )
    _show_preview("Stored records", records.groupBy("record_type").count())


def _run_status(spark: SparkSession, options: argparse.Namespace) -> None:
    verdicts = BundleExport(spark, options.output_dir).verdicts.read(
        options.school, options.year
    )
    _show_preview("Verdicts", verdicts.orderBy("ready", *SCHOOL_YEAR))
    file_sets = list_receipts(
        spark, f"{options.output_dir}/uploads", options.school, options.year
    )
    _write_result(file_sets, "file_sets", options.output_dir)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = catalog.jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in job_params and value is not None
    }
    _write_result(job(spark, **job_kwargs), options.job, options.output_dir)


def _write_result(result: DataFrame, name: str, output_dir: str) -> None:
    path = f"{output_dir}/results/{name}/{make_timestamp_name()}"
    result.write.parquet(path)
    _show_preview(f"Written to {path}", result.sparkSession.read.parquet(path))


def _list_jobs() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.jobs(area).items():
            print(f"  {name}: {job.__doc__.splitlines()[0]}")


def _warn_if_any(message: str, findings: DataFrame) -> None:
    if not findings.isEmpty():
        _show_preview(f"WARNING: {message}", findings)


def _show_preview(title: str, df: DataFrame) -> None:
    print(title)
    df.show(PREVIEW_ROWS, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_secret(path: str) -> str:
    """Read a secret from a file, since command-line arguments are visible to other users of the machine."""
    with open(path, encoding="utf-8") as file:
        return file.read().strip()


def _build_parser() -> argparse.ArgumentParser:
    today = date.today()
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    timetable_args = argparse.ArgumentParser(add_help=False)
    timetable_args.add_argument(
        "timetable_dir",
        help="holds a folder of .tfx files per school, named by its number",
    )
    timetable_args.add_argument("output_dir")
    timetable_args.add_argument("--school", type=int, help="this school only")
    timetable_args.add_argument(
        "--encoding", default=DEFAULT_ENCODING, help="of the .tfx files; default: UTF-8"
    )

    export_parser = subparsers.add_parser(
        "export",
        parents=[timetable_args],
        help="turn saved timetables into upload files",
    )
    export_parser.set_defaults(command=_run_export)
    year_group = export_parser.add_mutually_exclusive_group()
    year_group.add_argument(
        "--year", type=int, default=today.year, help="default: this year"
    )
    year_group.add_argument("--all-years", action="store_true")
    export_parser.add_argument(
        "--only-changed",
        action="store_true",
        help="skip years whose files are up to date",
    )
    export_parser.add_argument(
        "--swd", action="store_true", help="also write the disability-unit files"
    )

    filter_args = argparse.ArgumentParser(add_help=False)
    filter_args.add_argument("--school", type=int, help="this school only")
    filter_args.add_argument("--year", type=int, help="this year only")

    records_parser = subparsers.add_parser(
        "export-records",
        parents=[filter_args],
        help="turn record tables into upload files",
    )
    records_parser.set_defaults(command=_run_export_records)
    records_parser.add_argument("data_dir", help="holds the four record tables")
    records_parser.add_argument("output_dir")

    check_parser = subparsers.add_parser(
        "check", parents=[filter_args], help="find the faulty records of upload files"
    )
    check_parser.set_defaults(command=_run_check)
    check_parser.add_argument(
        "upload_dir",
        help="holds a folder per school and year, or the files of one; is only read",
    )
    check_parser.add_argument("output_dir")
    check_parser.add_argument(
        "--kind",
        default=Cohort.MAINSTREAM.value,
        help="or swd, or corrected; default: %(default)s",
    )

    load_parser = subparsers.add_parser(
        "load",
        parents=[timetable_args],
        help="turn saved timetables into stored record tables",
    )
    load_parser.set_defaults(command=_run_load)

    status_parser = subparsers.add_parser(
        "status",
        parents=[filter_args],
        help="list the upload folders, and which are finished",
    )
    status_parser.set_defaults(command=_run_status)
    status_parser.add_argument("output_dir", help="where files have been exported to")

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job",
        choices=catalog.jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    run_parser.add_argument(
        "--census",
        type=_parse_timestamp,
        help="when enrolments are counted, in ISO 8601; default: now",
    )
    run_parser.add_argument(
        "--batches",
        type=int,
        help="how many batches lesson changes or saves are taken in",
    )
    run_parser.add_argument(
        "--secret-file",
        dest="secret",
        type=_read_secret,
        help="holds the secret that pseudonyms depend on",
    )
    run_parser.add_argument(
        "--share",
        type=float,
        help="how much of its term's earlier content a save must keep",
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser

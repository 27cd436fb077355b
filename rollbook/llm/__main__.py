"""Run one corpus job on a data folder, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from rollbook.catalog import jobs
from rollbook.session import build_session
from rollbook.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and clean up its scratch data on exit."""
    parser = argparse.ArgumentParser(prog="rollbook.llm", description=__doc__)
    parser.add_argument("job", choices=jobs("llm"))
    parser.add_argument("data_dir")
    parser.add_argument(
        "output_dir",
        help="a new folder, for the result table and any files that the job writes",
    )
    args = parser.parse_args(argv)

    job = jobs("llm")[args.job]
    spark = build_session()
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    with scratch_scope(spark):
        job(spark, **job_kwargs).write.parquet(f"{args.output_dir}/result")


if __name__ == "__main__":
    main()

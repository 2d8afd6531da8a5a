"""The nightly run: one extract, three snapshots and both reports.

The three tables are read once with declared types and written as Parquet
tables under the output folder; the snapshots and both
reports read those files, so they see exactly the same rows even if the
source changes or an executor is lost in between, and the reports still get
column pruning and filter pushdown on the extract.  If taking the extract fails, it is retried; if every attempt
fails, the run stops before anything is written, so no report ever comes
from a partial extract.  Every output is written in overwrite mode, so a
rerun for the same run date replaces all of them.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odocheck.functions import dates
from odocheck.operators import windows
from odocheck.plans import backfill
from odocheck.session import scratch_path
from odocheck.sources import csv_files, schemas

log = logging.getLogger(__name__)

SNAPSHOT_NAMES = ("vt_user", "account", "history")


@dataclass(frozen=True)
class Extract:
    """One consistent extract of the run: users, accounts and trailing-window logs."""
    users: DataFrame
    accounts: DataFrame
    history: DataFrame


def take_extract(history: DataFrame, users: DataFrame, accounts: DataFrame, run_date,
                 days_back: int = dates.TRAILING_DAYS_BACK, attempts: int = 3,
                 wait_seconds: float = 5.0, extract_dir: str | None = None) -> Extract:
    """Write the run's extract once as Parquet tables and return them read back.

    The tables go to ``extract_dir`` (by default a new folder under the
    session's shared checkpoint folder).  A failed attempt is retried up to
    ``attempts`` times; every attempt overwrites the previous one's files, and
    the extract is only returned once all three tables are complete.
    """
    spark = history.sparkSession
    base = (extract_dir or scratch_path(spark, "extract")).rstrip("/")
    logs = (windows.filter_trailing_window(history, run_date, days_back)
            .select(*schemas.HISTORY_EXTRACT_COLUMNS))
    parts = {"vt_user": (users.select(*schemas.USERS.fieldNames()), schemas.USERS),
             "account": (accounts.select(*schemas.ACCOUNTS.fieldNames()), schemas.ACCOUNTS),
             "history": (logs, _extract_schema())}
    for attempt in range(1, attempts + 1):
        try:
            for name, (df, _) in parts.items():
                df.write.mode("overwrite").parquet(f"{base}/{name}")
            break
        except Exception:
            if attempt == attempts:
                raise
            log.warning("extract attempt %d of %d failed; retrying", attempt, attempts, exc_info=True)
            time.sleep(wait_seconds * attempt)
    back = {name: spark.read.schema(schema).parquet(f"{base}/{name}") for name, (_, schema) in parts.items()}
    return Extract(users=back["vt_user"], accounts=back["account"], history=back["history"])


def snapshot_paths(out_dir: str) -> dict[str, str]:
    """Where the three snapshots of a run are written."""
    base = out_dir.rstrip("/")
    return {name: f"{base}/snapshots/{name}" for name in SNAPSHOT_NAMES}


def report_paths(out_dir: str, run_date) -> dict[str, str]:
    """Where the trailing and daily report CSV folders of a run date are written."""
    base, d = out_dir.rstrip("/"), dates.as_date(run_date).isoformat()
    return {"trailing": f"{base}/reports/{d} Last 7 days activity users",
            "daily": f"{base}/reports/{d} activity users"}


def write_snapshots(extract: Extract, out_dir: str) -> DataFrame:
    """Write the three snapshots and return (snapshot_name, row_count) of each.

    The counts are taken from the Parquet extract each snapshot was written
    from, which Spark answers from file metadata instead of re-reading the
    CSV files.
    """
    paths = snapshot_paths(out_dir)
    frames = {"vt_user": extract.users, "account": extract.accounts, "history": extract.history}
    for name, df in frames.items():
        csv_files.write_csv(df, paths[name])
    counts = [frames[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("snapshot_name"), "row_count") for name in SNAPSHOT_NAMES]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def _extract_schema():
    return T.StructType([f for f in schemas.HISTORY.fields
                         if f.name in schemas.HISTORY_EXTRACT_COLUMNS])


def nightly_run(history: DataFrame, users: DataFrame, accounts: DataFrame, run_date,
                out_dir: str, attempts: int = 3) -> DataFrame:
    """Run the nightly job for ``run_date`` and return both reports with a ``report`` label.

    Both reports come from one pass over the extract (see
    :func:`odocheck.plans.backfill.windowed_reports`).
    """
    extract = take_extract(history, users, accounts, run_date, attempts=attempts,
                           extract_dir=f"{out_dir.rstrip('/')}/extract")
    write_snapshots(extract, out_dir)
    both = backfill.windowed_reports(
        extract.history, extract.users, extract.accounts,
        {"trailing": dates.trailing_range(run_date), "daily": dates.previous_day_range(run_date)})
    paths = report_paths(out_dir, run_date)
    for name in ("trailing", "daily"):
        report = both.where(F.col("report") == name).select(*schemas.REPORT_COLUMNS)
        csv_files.write_report_csv(report, paths[name])
    return both.select("report", *schemas.REPORT_COLUMNS)

"""Randomly generated tables with odd rows: every report against its SQL statement in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import pytest

from odocheck.operators import validation
from odocheck.plans import backfill, reports, summaries
from odocheck.sources import schemas

RUN_DATE = "2025-03-20"
# Made-up event types, including near-misses of the exempt ones.
EVENT_TYPES = ["Driving", "OnDuty", "DiagSyncClear", "MalSyncClear", "DiagMissingClear", "diagsyncclear",
               " Driving", "Driving\t", "MalSyncClear||x", "", "-", None, "Ｄriving", "Note: " + "x" * 300]
READINGS = [0.0, -0.0, -1.0, -0.5, 12.5, 1e9, float("nan"), None]


def generate(seed: int):
    rng = random.Random(seed)
    account_ids = [rng.randrange(1, 10**11) for _ in range(6)]
    accounts = [(a, rng.choice(["Acme", "acme ", '"Quoted"', "Ünïcode", None, "Comma, Inc", "-"]))
                for a in account_ids] + [(account_ids[0], "Zeta")]
    user_ids = [rng.randrange(1, 10**12) for _ in range(25)]
    users = [(u, rng.choice(["Ann", "ann", None, "", "Иван"]), rng.choice(["Lee", None, " Kim"]),
              rng.choice(["a@x", "b@x", None, ""]),
              rng.choice(account_ids + [None, 12345])) for u in user_ids]
    users += [users[0], (users[1][0], "Bo", "Re", "c@x", account_ids[1])]
    start = dt.datetime(2025, 3, 8)
    history = []
    for _ in range(600):
        user = rng.choice(user_ids + [None, 777, 888])
        if rng.random() < 0.05:
            created = rng.choice([None, dt.datetime(1970, 1, 1), dt.datetime(2031, 5, 5)])
        else:
            created = start + dt.timedelta(seconds=rng.randrange(0, 16 * 86400))
            if rng.random() < 0.05:
                created = created.replace(hour=0, minute=0, second=0, microsecond=0)
        upload = None if created is None else created + dt.timedelta(minutes=rng.randrange(-30, 3000))
        history.append((user, rng.choice(EVENT_TYPES), created, rng.choice(READINGS),
                        rng.choice(READINGS), upload))
    # Drivers seen only before the trailing window, or never.
    quiet = [rng.randrange(1, 10**12) for _ in range(5)]
    users += [(u, "Q", None, f"q{i}@x", rng.choice(account_ids)) for i, u in enumerate(quiet)]
    for u in quiet[:3]:
        for _ in range(3):
            created = dt.datetime(2025, 3, 1) + dt.timedelta(seconds=rng.randrange(0, 10 * 86400))
            history.append((u, "Driving", created, 5.0, 5.0, created))
    history += history[:20]
    return history, users, accounts


def normal(rows):
    def one(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reports_match_sql_on_random_tables(spark, scratch, seed):
    history_rows, user_rows, account_rows = generate(seed)
    history = spark.createDataFrame(history_rows, schemas.HISTORY)
    users = spark.createDataFrame(user_rows, schemas.USERS)
    accounts = spark.createDataFrame(account_rows, schemas.ACCOUNTS)
    con = duckdb.connect()
    for name, df in (("driver_history", history), ("vt_user", users), ("accounts", accounts)):
        path = f"{scratch}/{name}"
        df.write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cases = [
        (reports.trailing_report(history, users, accounts, RUN_DATE), reports.trailing_report_sql(RUN_DATE)),
        (reports.daily_report(history, users, accounts, RUN_DATE), reports.daily_report_sql(RUN_DATE)),
        (reports.report_with_fallback(history, users, accounts, RUN_DATE),
         reports.trailing_report_sql(RUN_DATE, fallback=True)),
        (reports.full_history_report(history, users, accounts), reports.exception_report_sql("TRUE")),
        (backfill.trailing_report_backfill(history, users, accounts, "2025-03-14", "2025-03-26"),
         backfill.report_backfill_sql("2025-03-14", "2025-03-26", 0, 8)),
        (summaries.inactive_users(history, users, accounts, RUN_DATE), summaries.inactive_users_sql(RUN_DATE)),
        (summaries.account_exception_summary(history, users, accounts, RUN_DATE),
         summaries.account_exception_summary_sql(RUN_DATE)),
        (summaries.event_type_exception_summary(history, RUN_DATE),
         summaries.event_type_exception_summary_sql(RUN_DATE)),
        (summaries.daily_active_users_by_account(history, users, accounts),
         summaries.daily_active_users_by_account_sql()),
        (summaries.daily_exception_trend(history), summaries.daily_exception_trend_sql()),
        (summaries.late_logs(history), summaries.late_logs_sql()),
        (validation.history_quality_audit(history, users), validation.history_quality_audit_sql()),
        (validation.duplicate_log_rows(history), validation.DUPLICATE_LOG_ROWS_SQL),
        (validation.user_record_conflicts(users), validation.USER_RECORD_CONFLICTS_SQL),
    ]
    for df, sql in cases:
        assert normal(df.collect()) == normal(con.sql(sql).fetchall())
    assert len(cases[5][0].collect()) >= 5
    con.close()

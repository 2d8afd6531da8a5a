"""Small hand-built tables with every edge case of the report.

All names, e-mails and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from odocheck.sources import schemas

RUN_DATE = "2024-03-10"

ACCOUNTS = [(10, "Acme Freight"), (20, "Blue, Inc"), (30, None)]

USERS = [
    (1, "Ann", "Lee", "ann@example.com", 10),
    (2, "Bo", "Kim", "bo@example.com", 20),
    (3, "Cy", "Roe", "cy@example.com", 99),   # account that does not exist
    (4, "Di", "Poe", "di@example.com", 10),   # no logs
    (5, "Ed", "Fox", "ed@example.com", 30),   # account with a NULL name
]

# user_id, event_type, create_date, physical_odometer_km, odometer_km
HISTORY = [
    (1, "Driving", "2024-03-02 00:00:00", 0.0, 100.0),
    (1, "Driving", "2024-03-09 08:00:00", -5.0, 110.0),
    (1, "OnDuty", "2024-03-09 23:59:59", 0.0, 120.0),
    (1, "DiagSyncClear", "2024-03-09 10:00:00", -1.0, 115.0),
    (1, "Driving", "2024-03-05 12:00:00", None, -3.0),
    (1, "OffDuty", "2024-03-10 00:00:00", 120.5, 120.5),
    (1, "Driving", "2024-03-01 23:59:59", -9.0, 90.0),
    (2, "Driving", "2024-03-09 12:00:00", 300.0, 0.0),
    (2, "MalSyncClear", "2024-03-04 09:00:00", 0.0, 280.0),
    (2, "DiagMissingClear", "2024-03-04 10:00:00", -2.0, 281.0),
    (3, "OnDuty", "2024-03-06 07:00:00", -0.5, 50.0),
    (3, "Driving", "2024-03-11 00:00:00", 0.0, 60.0),
    (5, "Driving", "2024-03-07 15:00:00", 10.0, 10.0),
    (9, "Driving", "2024-03-09 06:00:00", 0.0, 5.0),
    (None, "Driving", "2024-03-09 07:00:00", 0.0, 5.0),
]

HEADER = (",Email,Account name,First name,Last name,Logs,Exceptions,Exceptions/Logs,"
          "Exceptions under zero,Except UnZero/Logs,Exceptions type,Exceptions type num,"
          "Exceptions Type/Logs")

EXPECTED_TRAILING = [
    HEADER,
    "0,ann@example.com,Acme Freight,Ann,Lee,6,3,50.0%,1,16.7%,Driving,2,33.3%",
    "1,ann@example.com,Acme Freight,Ann,Lee,6,3,50.0%,1,16.7%,OnDuty,1,16.7%",
    '2,bo@example.com,"Blue, Inc",Bo,Kim,3,0,0.0%,0,0.0%,-,-,-',
    "3,cy@example.com,-,Cy,Roe,1,1,100.0%,1,100.0%,OnDuty,1,100.0%",
    "4,ed@example.com,,Ed,Fox,1,0,0.0%,0,0.0%,-,-,-",
    "5,,,,,1,1,100.0%,0,0.0%,Driving,1,100.0%",
]

EXPECTED_DAILY = [
    HEADER,
    "0,ann@example.com,Acme Freight,Ann,Lee,3,2,66.7%,1,33.3%,Driving,1,33.3%",
    "1,ann@example.com,Acme Freight,Ann,Lee,3,2,66.7%,1,33.3%,OnDuty,1,33.3%",
    '2,bo@example.com,"Blue, Inc",Bo,Kim,1,0,0.0%,0,0.0%,-,-,-',
    "3,,,,,1,1,100.0%,0,0.0%,Driving,1,100.0%",
]

EXPECTED_EMPTY = [HEADER, "0,-,-,-,-,0,0,-,0,-,-,0,-"]


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def history_rows(rows, upload_lag=dt.timedelta(seconds=30)):
    """Six-column log rows; the upload time follows the event by ``upload_lag``."""
    out = []
    for user_id, event_type, created, reading, odometer in rows:
        c = ts(created)
        out.append((user_id, event_type, c, reading, odometer, None if c is None else c + upload_lag))
    return out


def tables(spark, history=HISTORY, users=USERS, accounts=ACCOUNTS):
    """(history, users, accounts) DataFrames with the declared schemas."""
    return (spark.createDataFrame(history_rows(history), schemas.HISTORY),
            spark.createDataFrame(users, schemas.USERS),
            spark.createDataFrame(accounts, schemas.ACCOUNTS))

"""The user dimension: account names, repeated ids and unknown users.

All names, e-mails and ids are made up for the tests.
"""

from __future__ import annotations

from odocheck.operators import dimensions
from odocheck.plans import reports
from odocheck.sources import schemas
from tests import fixtures


def directory(spark, users, accounts):
    df = dimensions.user_directory(spark.createDataFrame(users, schemas.USERS),
                                   spark.createDataFrame(accounts, schemas.ACCOUNTS))
    return {r.user_id: r for r in df.collect()}


def test_account_name_rules(spark):
    users = [(1, "A", "B", "a@x", 10), (2, "C", "D", "c@x", 99), (3, "E", "F", "e@x", None),
             (4, "G", "H", "g@x", 30)]
    accounts = [(10, "Acme"), (30, None)]
    d = directory(spark, users, accounts)
    assert d[1].account_name == "Acme"
    assert d[2].account_name == "-"       # no such account
    assert d[3].account_name == "-"       # no account reference
    assert d[4].account_name is None      # the account's name is NULL, which is not '-'


def test_repeated_ids_take_greatest_values(spark):
    users = [(1, "ann", None, "b@x", 10), (1, "Ann", "Lee", "a@x", 20), (1, "ann", None, "b@x", 10)]
    accounts = [(10, "Zed"), (20, "Acme"), (20, "acme"), (20, None)]
    d = directory(spark, users, accounts)
    assert len(d) == 1
    assert (d[1].first_name, d[1].last_name, d[1].email, d[1].account_name) == ("ann", "Lee", "b@x", "acme")


def test_repeated_dimension_rows_never_multiply_counts(spark):
    history, users, accounts = fixtures.tables(spark)
    doubled_users = users.unionByName(users)
    doubled_accounts = accounts.unionByName(accounts)
    base = sorted(reports.trailing_report(history, users, accounts, fixtures.RUN_DATE).collect())
    doubled = sorted(reports.trailing_report(history, doubled_users, doubled_accounts,
                                             fixtures.RUN_DATE).collect())
    assert base == doubled


def test_missing_account_pairs(spark):
    users = spark.createDataFrame([(1, "a", "b", "c", None), (1, "a", "b", "c", None),
                                   (2, "a", "b", "c", 10), (2, "a", "b", "c", 77),
                                   (3, "a", "b", "c", 88), (3, "a", "b", "c", 89)], schemas.USERS)
    accounts = spark.createDataFrame([(10, "x")], schemas.ACCOUNTS)
    got = sorted(tuple(r) for r in dimensions.users_missing_account(users, accounts).collect())
    assert got == [(1, None), (2, 77), (3, 88), (3, 89)]


def test_users_of_a_large_missing_account_are_kept(spark):
    users = spark.createDataFrame(
        [(i, f"f{i}", f"l{i}", f"u{i}@x", 99 if i % 4 else 20) for i in range(60)]
        + [(100, "a", "b", "c", 10), (101, "a", "b", "c", None)], schemas.USERS)
    accounts = spark.createDataFrame([(10, "Big"), (20, None), (30, "Unused")], schemas.ACCOUNTS)
    names = {r[0]: r[-1] for r in dimensions.join_users_accounts(users, accounts).collect()}
    assert len(names) == 62
    assert all(names[i] == ("-" if i % 4 else None) for i in range(60))
    assert names[100] == "Big" and names[101] == "-"


def test_inactive_users(spark):
    from odocheck.plans import summaries
    history_rows = fixtures.HISTORY + [(6, "Driving", "2024-02-20 08:00:00", 5.0, 5.0),
                                       (6, "Driving", "2024-03-11 08:00:00", 5.0, 5.0)]
    users_rows = fixtures.USERS + [(6, "Fy", "Lo", "fy@example.com", 20), (7, "Gu", "Ma", None, None)]
    history, users, accounts = fixtures.tables(spark, history=history_rows, users=users_rows)
    got = {r.user_id: r for r in summaries.inactive_users(history, users, accounts, fixtures.RUN_DATE).collect()}
    assert sorted(got) == [4, 6, 7]
    assert got[4].last_log is None and got[4].account_name == "Acme Freight"
    assert str(got[6].last_log) == "2024-02-20 08:00:00" and got[6].account_name == "Blue, Inc"
    assert got[7].email is None and got[7].account_name == "-"

"""The user dimension: one row per user id with the details the report shows.

User and account ids are not enforced unique, so both tables are reduced to
one row per id before they meet any per-user metric; a repeated record can
therefore never multiply a count.  For each id the greatest non-NULL value
(code point order) of each detail is kept.

The account of a user row is looked up by ``account_id``: a row without a
matching account shows ``-``, an account whose name is NULL shows NULL.
Rows with a NULL ``account_id`` skip the join entirely, so they cannot pile
up in the single partition a NULL join key would hash to; an account with very
many users is left to adaptive execution, which splits the users' side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.functions.flags import MISSING


def account_names(accounts: DataFrame) -> DataFrame:
    """One row per account id: ``account_id`` and its greatest non-NULL ``name``."""
    return (accounts.groupBy(F.col("id").alias("account_id"))
            .agg(F.max("name").alias("name")))


def join_users_accounts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each user row with its ``account_name`` and ``matched_account_id``.

    ``matched_account_id`` is the row's ``account_id`` when an account has
    that id, else NULL; ``account_name`` is that account's name, or ``-``
    when there is no such account.
    """
    names = account_names(accounts).withColumnRenamed("account_id", "matched_account_id")
    cols = ["id", "first_name", "last_name", "email", "account_id"]
    with_ref = users.where(F.col("account_id").isNotNull()).select(*cols)
    found = (with_ref.join(names, with_ref.account_id == names.matched_account_id, "left")
             .select(*cols, "matched_account_id",
                     F.when(F.col("matched_account_id").isNull(), F.lit(MISSING))
                     .otherwise(F.col("name")).alias("account_name")))
    without_ref = (users.where(F.col("account_id").isNull()).select(*cols)
                   .withColumn("matched_account_id", F.lit(None).cast("long"))
                   .withColumn("account_name", F.lit(MISSING)))
    return found.unionByName(without_ref)


def user_dimension(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per user id: details, ``account_name`` and ``account_id``.

    ``account_id`` is the greatest of the id's account references that name
    an existing account (NULL if none); ``account_name`` is the greatest
    non-NULL name contributed by the id's rows, ``-`` meaning no account.
    """
    rows = join_users_accounts(users, accounts)
    return (rows.groupBy(F.col("id").alias("user_id"))
            .agg(F.max("email").alias("email"),
                 F.max("account_name").alias("account_name"),
                 F.max("first_name").alias("first_name"),
                 F.max("last_name").alias("last_name"),
                 F.max("matched_account_id").alias("account_id")))


def user_directory(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """The clean user directory: user_id, email, account_name, first_name, last_name."""
    return user_dimension(users, accounts).select(
        "user_id", "email", "account_name", "first_name", "last_name")


def join_totals_users(totals: DataFrame, directory: DataFrame) -> DataFrame:
    """Per-user rows with the user's details; unknown ids keep NULL details."""
    return totals.join(directory, "user_id", "left")


def users_missing_account(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (user_id, account_id) of user rows whose account is NULL or unknown."""
    known = accounts.select(F.col("id").alias("account_id")).where(F.col("account_id").isNotNull())
    refs = users.select(F.col("id").alias("user_id"), "account_id")
    # NULL references cannot match; they bypass the anti-join rather than all
    # landing in the one partition a NULL key hashes to.
    dangling = refs.where(F.col("account_id").isNotNull()).join(known, "account_id", "left_anti")
    empty = refs.where(F.col("account_id").isNull())
    return dangling.select("user_id", "account_id").unionByName(empty).distinct()


# The user directory in SQL.
USER_DIRECTORY_SQL = """
SELECT u.id AS user_id, max(u.email) AS email,
       max(CASE WHEN a.id IS NULL THEN '-' ELSE a.name END) AS account_name,
       max(u.first_name) AS first_name, max(u.last_name) AS last_name
FROM vt_user u LEFT JOIN (SELECT id, max(name) AS name FROM accounts GROUP BY id) a
  ON u.account_id = a.id
GROUP BY u.id
"""

# Each user's account for per-account summaries: the greatest account
# reference that names an existing account.
USER_ACCOUNT_SQL = """
SELECT u.id AS user_id, max(a.id) AS account_id
FROM vt_user u LEFT JOIN (SELECT DISTINCT id FROM accounts) a ON u.account_id = a.id
GROUP BY u.id
"""

USERS_MISSING_ACCOUNT_SQL = """
SELECT DISTINCT u.id AS user_id, u.account_id
FROM vt_user u
WHERE u.account_id IS NULL OR u.account_id NOT IN (SELECT id FROM accounts)
"""

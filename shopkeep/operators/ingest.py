"""Customer ingestion: serial ids and validated signups.

New ids continue after the highest id ever issued and follow the signup order without
gaps. Positions come from ``dense_sequence`` (range-partitioned numbering), never from a
single-task global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.exprs import ntz
from shopkeep.functions.scan import dense_sequence
from shopkeep.operators.quality import email_ok, over_limit, phone_ok


def max_id(df: DataFrame, key: str) -> int:
    """Largest key of a table (0 for an empty table): one scalar reaches the driver."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_serial_ids(signups: DataFrame, after: int, order_col: str = "signup_seq",
                      out: str = "customer_id") -> DataFrame:
    """Add ``out`` = ``after`` + the 1-based rank of each row by ``order_col``."""
    seq = dense_sequence(signups, [order_col], out="_seq")
    return seq.withColumn(out, F.lit(after) + F.col("_seq")).drop("_seq")


def signup_reason() -> F.Column:
    """First row-local rule a signup breaks, or NULL."""
    name, email, phone = F.col("name"), F.col("email"), F.col("phone")
    return (
        F.when(name.isNull() | email.isNull(), F.lit("not_null"))
        .when(over_limit(name, 100) | over_limit(email, 100) | over_limit(phone, 15), F.lit("type_bounds"))
        .when(~phone_ok(phone), F.lit("phone_format"))
        .when(~email_ok(email), F.lit("email_format"))
    )


def judge_signups(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Each signup with ``status`` and ``reason``.

    Row-local rules come first. Among the signups passing them, an email (compared
    exactly) already held by a customer is taken; otherwise the earliest signup with
    that email is inserted and later ones are rejected as ``unique``. The first signup
    per email is found with a grouped minimum, not a window, so a common email does not
    load one task.
    """
    judged = signups.withColumn("reason", signup_reason())
    candidates = judged.where(F.col("reason").isNull())
    taken = customers.where(F.col("email").isNotNull()).select("email").distinct().withColumn("_taken", F.lit(True))
    first = candidates.groupBy("email").agg(F.min("signup_seq").alias("_first_seq"))
    unique_ok = (
        candidates.select("signup_seq", "email").join(first, "email").join(taken, "email", "left")
        .select("signup_seq", ((F.col("signup_seq") == F.col("_first_seq")) & F.col("_taken").isNull()).alias("_ok"))
    )
    out = judged.join(unique_ok, "signup_seq", "left")
    reason = F.coalesce(F.col("reason"), F.when(~F.col("_ok"), F.lit("unique")))
    return out.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("inserted")).otherwise(F.lit("rejected"))).drop("_ok")


def ingest_signups(signups: DataFrame, customers: DataFrame, now: dt.datetime,
                   after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Judge signups and number the inserted ones after the highest customer id (``after``
    when the caller already knows it).

    Returns ``(outcomes, new_customers)``: one outcome per signup (signup_seq, status,
    customer_id, reason) and the customer rows to append, registered at ``now`` with
    address and phone kept as given (NULL stays NULL).
    """
    judged = judge_signups(signups, customers)
    judged = judged.checkpoint()
    start = max_id(customers, "customer_id") if after is None else after
    inserted = assign_serial_ids(judged.where(F.col("status") == "inserted").select("signup_seq"), after=start)
    outcomes = judged.join(inserted, "signup_seq", "left").select("signup_seq", "status", "customer_id", "reason")
    new_customers = (
        judged.join(inserted, "signup_seq").select(
            "customer_id", "name", "email", "address", "phone",
            ntz(now).alias("registration_date"))
    )
    return outcomes, new_customers


ASSIGN_SERIAL_IDS_SQL = """
SELECT signup_seq, (SELECT MAX(customer_id) FROM shop_customers) + row_number() OVER (ORDER BY signup_seq) AS customer_id
FROM customer_signups
"""

INGEST_CUSTOMER_SIGNUPS_SQL = r"""
WITH s AS (
  SELECT *, CASE WHEN name IS NULL OR email IS NULL THEN 'not_null'
                 WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100
                      OR COALESCE(length(rtrim(phone, ' ')) > 15, false) THEN 'type_bounds'
                 WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10,15}') THEN 'phone_format'
                 WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'email_format'
            END AS r
  FROM customer_signups),
c AS (SELECT signup_seq, email, row_number() OVER (PARTITION BY email ORDER BY signup_seq) AS k FROM s WHERE r IS NULL),
j AS (
  SELECT s.signup_seq,
         COALESCE(s.r, CASE WHEN c.k > 1 OR c.email IN (SELECT email FROM shop_customers WHERE email IS NOT NULL)
                            THEN 'unique' END) AS reason
  FROM s LEFT JOIN c ON c.signup_seq = s.signup_seq)
SELECT signup_seq, CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS status,
       CASE WHEN reason IS NULL THEN (SELECT MAX(customer_id) FROM shop_customers)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY signup_seq) END AS customer_id,
       reason
FROM j
"""

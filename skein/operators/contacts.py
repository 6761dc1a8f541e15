"""How central phone users and their SMS contacts are in the network of who writes with whom.

A person's rank is a small equal part plus what linked persons pass on, each by
the share of messages exchanged.  Users link to contacts only, so one round goes
from the users to the contacts and back.  Chebyshev acceleration makes every
round cut the error to about a third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.sizing import MAX_BROADCAST_ROWS
from skein.session import scratch_path

PASSED_ON = 0.85
# No rank is further from the exact one than this part of it.
TOLERANCE = 0.002


def _written(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lookup(persons: DataFrame, n: int) -> DataFrame:
    """``persons``, a table of ``n`` persons, marked as the side of a join that may be broadcast.

    Left to itself, the planner may broadcast the links instead: their files are
    small for their number of rows.  Too many persons are joined by a shuffle.
    """
    return F.broadcast(persons) if n <= MAX_BROADCAST_ROWS else persons.hint("merge")


def contact_ranks(records: DataFrame) -> DataFrame:
    """(kind, id, messages, rank) of every user and contact in ``records``.

    ``records`` are typed SMS records.  Those without a contact are left out and
    records equal in all but ``line_id`` count once.  Ranks sum to one.
    """
    messages = records.where("user_id is not null and contact_id is not null").drop("line_id").distinct()
    pairs = _written(messages.groupBy("user_id", "contact_id").agg(F.count(F.lit(1)).alias("messages")), "contact-pairs")
    of_user = pairs.groupBy("user_id").agg(F.sum("messages").alias("sent"))
    of_contact = pairs.groupBy("contact_id").agg(F.sum("messages").alias("received"))
    n_users, n_contacts = of_user.count(), of_contact.count()
    links = pairs.join(_lookup(of_user, n_users), "user_id").join(_lookup(of_contact, n_contacts), "contact_id")
    links = _written(links, "contact-links")
    total = links.agg(F.sum("messages")).first()[0] or 1
    own_part = (1 - PASSED_ON) / max(n_users + n_contacts, 1)

    def contacts_from(users: DataFrame) -> DataFrame:
        passed = F.sum(F.col("rank") * F.col("messages") / F.col("sent"))
        return links.join(_lookup(users.select("user_id", "rank"), n_users), "user_id").groupBy("contact_id").agg(
            F.sum("messages").alias("messages"), (own_part + PASSED_ON * passed).alias("rank")
        )

    def users_from(contacts: DataFrame) -> DataFrame:
        passed = F.sum(F.col("rank") * F.col("messages") / F.col("received"))
        return links.join(_lookup(contacts.select("contact_id", "rank"), n_contacts), "contact_id").groupBy("user_id").agg(
            (own_part + PASSED_ON * passed).alias("next")
        )

    # A round shrinks each part of the error by a factor between 0 and PASSED_ON squared.
    stretch = 2 / (2 - PASSED_ON**2)
    spread = stretch - 1
    weight = 1.0
    start = (F.col("sent") / (2 * total)).alias("rank")
    users = _written(of_user.select("user_id", F.col("sent").alias("messages"), start, start.alias("before")), "user-ranks")
    while True:
        step = users_from(contacts_from(users)).join(_lookup(users, n_users), "user_id")
        step = step.withColumn("change", F.col("next") - F.col("rank"))
        moved = weight * (stretch * F.col("change") + F.col("rank") - F.col("before")) + F.col("before")
        step = step.select("user_id", "messages", moved.alias("moved"), F.col("rank").alias("before"), F.abs("change").alias("change"))
        step = _written(step.withColumnRenamed("moved", "rank"), "user-ranks")
        # Errors add up like ranks do, so a change that is small beside everyone's own part is small beside every rank.
        largest = step.agg(F.max("change")).first()[0] or 0.0
        if largest <= TOLERANCE * own_part:
            break
        weight = 1 / (1 - spread**2 / 2) if weight == 1.0 else 1 / (1 - spread**2 * weight / 4)
        users = step
    contacts = contacts_from(users).select(F.lit("contact").alias("kind"), F.col("contact_id").alias("id"), "messages", "rank")
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "messages", "rank").union(contacts)

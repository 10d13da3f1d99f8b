"""Identity resolution: find users who may be the same person based on shared contact details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import BLOCKED, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import stage


def linked_users(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Group users that are transitively linked by shared email addresses or mobile numbers.

    Each group is identified by its lowest user ID and includes its size and the total flag count on
    transfers its users sent. `linked_to_blocked` is true if another user in the group owns a
    blocked account, which may indicate block evasion under a new identity.
    """
    ledger = open_ledger(spark, source)
    members = connected_components(stage(_link_by_shared_contact(ledger.users)))
    flag_counts = ledger.flagged_senders.withColumnRenamed(SENDER, "account_id")
    is_blocked = F.col("account_status").eqNullSafe(BLOCKED).cast("int")
    user_stats = (
        ledger.accounts.join(flag_counts, "account_id", "left")
        .groupBy(F.col("user_id").alias("node"))
        .agg(F.sum("flag_count").alias("flags"), F.max(is_blocked).alias("blocked"))
    )
    members = stage(members.join(user_stats, "node", "left").fillna(0))
    group_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("flags").alias("group_flags"),
        F.sum("blocked").alias("blocked_owners"),
    )
    return lookup(
        members, group_stats, "component", "inner", spread_by="node"
    ).selectExpr(
        "node AS user_id",
        "group_id",
        "group_size",
        "group_flags",
        "blocked_owners > blocked AS linked_to_blocked",
    )


def _link_by_shared_contact(users: DataFrame) -> DataFrame:
    """Link each user to the lowest user ID with the same email or mobile, avoiding all pairs."""
    normalized_email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    normalized_mobile = F.regexp_replace("mobile", "[^0-9]", "")
    contact_cols = F.posexplode(F.array(normalized_email, normalized_mobile)).alias(
        "kind", "value"
    )
    contacts = users.select("user_id", contact_cols).filter("value != ''")
    contact_stats = contacts.groupBy("kind", "value").agg(
        F.min("user_id"), F.count("*")
    )
    shared = stage(
        contact_stats.toDF("kind", "value", "lowest", "holders").filter("holders > 1")
    )
    edges = lookup(contacts, shared, ["kind", "value"], "inner", spread_by="user_id")
    return edges.select("user_id", "lowest").filter("user_id != lowest")

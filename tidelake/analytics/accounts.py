"""Detection of linked user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.text import normalized
from tidelake.models.users import get_distinct_user_ids
from tidelake.operators.components import connected_components
from tidelake.operators.joins import semi_join, lookup_join


def find_linked_accounts(raw_users: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Group accounts into connected components based on shared emails and sessions."""
    known_users = get_distinct_user_ids(raw_users)
    emails = raw_users.select(normalized("email").alias("shared"), "user_id").distinct()
    sessions = raw_events.select(
        F.col("session_id").alias("shared"), "user_id"
    ).distinct()
    edges = _build_star_edges(emails).unionByName(
        _build_star_edges(semi_join(sessions, known_users, ["user_id"]))
    )
    members = connected_components(edges).toDF("user_id", "group_id")

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_id = F.coalesce("group_id", "user_id")
    user_groups = known_users.join(members, "user_id", "left").withColumn(
        "group_id", group_id
    )
    return lookup_join(user_groups, group_sizes, ["group_id"]).fillna({"group_size": 1})


def _build_star_edges(identifiers: DataFrame) -> DataFrame:
    """Link each user to the minimum user ID per `shared` value, avoiding all-pairs edges."""
    # Spark would infer the null filter on only one branch, and then scan the source twice.
    identifiers = identifiers.filter(
        (F.col("shared") != "") & F.col("user_id").isNotNull()
    )
    identifier_stats = identifiers.groupBy("shared").agg(
        F.min("user_id").alias("hub"), F.count("*").alias("users")
    )
    hubs = identifier_stats.filter(F.col("users") > 1).drop("users")
    return lookup_join(identifiers, hubs, ["shared"], "inner").select("user_id", "hub")

"""Find households and duplicate identities by linking customers who share contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch

CONTACT_COLUMNS = ("customer_email", "customer_phone")


def linked_customer_groups(silver: DataFrame) -> DataFrame:
    """Return each customer with the minimum id and size of their connected component in the shared-contact graph.

    Customers who share a contact are linked to the minimum id among them rather than pairwise, so a call centre
    number shared by a million customers produces only a million edges.
    """
    distinct_contacts = (
        silver.filter(F.isnotnull("customer_id"))
        .select("customer_id", *CONTACT_COLUMNS)
        .distinct()
    )
    customers = Scratch(silver.sparkSession, "contacts").keep(distinct_contacts)
    contacts = customers.unpivot(
        "customer_id", list(CONTACT_COLUMNS), "kind", "contact"
    ).filter(F.isnotnull("contact"))
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter("first_user != last_user")
    )
    edges = join_skewed(contacts, shared_contacts, ["kind", "contact"]).select(
        "customer_id", "first_user"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        customers.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return join_skewed(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )

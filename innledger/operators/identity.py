"""Identity resolution: link customer ids that belong to one person via shared email addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, translate, trim

from innledger.functions.arithmetic import money_or_zero, money_sum
from innledger.operators.components import connected_components
from innledger.operators.keys import join_dimension
from innledger.operators.kpis import aggregate_customer_spend
from innledger.scratch import materialize

MAX_IDS_PER_EMAIL = 20


def build_email_edges(
    customers: DataFrame, placeholder_ids: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """Build edges from each customer id to the smallest id with the same email address.

    Matching ignores surrounding spaces and ASCII case. An address used by more than
    ``placeholder_ids`` ids is treated as a front-desk placeholder and excluded.
    """
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    customer_emails = (
        customers.filter(col("customer_id").isNotNull() & col("email").contains("@"))
        .select(normalized_email.alias("address"), col("customer_id").alias("src"))
        .distinct()
    )
    shared_emails = (
        customer_emails.groupBy("address")
        .agg(F.min("src").alias("dst"), count("*").alias("ids"))
        .filter(col("ids").between(2, placeholder_ids))
    )
    return join_dimension(customer_emails, shared_emails, "address").select(
        "src", "dst"
    )


def identity_groups(
    customers: DataFrame, bookings: DataFrame, placeholder_ids: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """Return each customer id with its identity group's smallest id, size and total revenue.

    ``customers`` should be raw, since deduplication can drop the record with the linking email;
    ``bookings`` should be cleaned.
    """
    components = connected_components(build_email_edges(customers, placeholder_ids))
    customer_components = materialize(
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(aggregate_customer_spend(bookings), "customer_id", "left")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select("customer_id", "component", "revenue_sum")
    )
    unlinked = customer_components.filter(col("component").isNull()).select(
        "customer_id",
        col("customer_id").alias("group_id"),
        lit(1).cast("bigint").alias("group_size"),
        money_or_zero("revenue_sum").alias("group_revenue"),
    )
    linked = customer_components.filter(col("component").isNotNull())
    groups = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        money_sum("revenue_sum").alias("group_revenue"),
    )
    return unlinked.unionByName(
        join_dimension(linked, groups, "component").select(*unlinked.columns)
    )

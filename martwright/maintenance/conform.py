"""Entity resolution for dimension members: duplicates, spelling variants and repeat sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from martwright.functions.rows import all_not_null
from martwright.functions.text import extract_digits, normalize_text, spelling_key
from martwright.operators.components import connected_components
from martwright.operators.lookup import Lookup, join_lookup, join_lookups
from martwright.plans.dimensions import is_placeholder
from martwright.schema import ADDRESS, FACT, SALES_ID, Dimension
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse


def merge_duplicate_members(
    warehouse: Warehouse, fact: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Deduplicate a stored dimension, keeping the smallest id per natural key, and repoint facts.

    `fact` and `members` may be the warehouse's own tables. Facts are written first, so none
    references a deleted member even if the repair is interrupted. Returns the facts with `old_id`
    and an `action`: 'kept', 'repointed', or 'orphan' for an id missing from the dimension.
    Placeholders represent distinct missing members, so they are not merged.
    """
    natural_key = dimension.natural_key
    id_column = dimension.id_column
    old_id = col(id_column)
    survivor_id = col("survivor")
    min_ids = (
        members.filter(~is_placeholder())
        .groupBy(*natural_key)
        .agg(F.min(old_id).alias("survivor"))
    )
    mapped_members = join_lookup(members, min_ids, natural_key, "left", null_safe=True)
    resolved_id = when(is_placeholder(), old_id).otherwise(survivor_id)
    mapped_members = materialize(mapped_members.withColumn("survivor", resolved_id))
    id_mapping = mapped_members.groupBy(id_column).agg(
        F.min(survivor_id).alias("survivor")
    )
    action = when(isnull(survivor_id), "orphan").when(
        survivor_id != old_id, "repointed"
    )
    repointed = materialize(
        join_lookups(
            fact, [Lookup(id_mapping, [id_column], "left")], spread_by=[SALES_ID]
        )
        .withColumns({"old_id": old_id, "action": action.otherwise("kept")})
        .withColumn(id_column, coalesce(survivor_id, old_id))
        .drop("survivor")
    )
    warehouse.rewrite(FACT, repointed.drop("old_id", "action"))
    warehouse.rewrite(
        dimension.table, mapped_members.filter(old_id == survivor_id).drop("survivor")
    )
    return repointed


def build_canonical_address_map(lines: DataFrame) -> DataFrame:
    """Map each complete address to its most frequent spelling, with ties going to the smallest.

    Text is normalized once per distinct spelling, not once per line.
    """
    address_key = ADDRESS.natural_key
    address_counts = (
        lines.filter(all_not_null(address_key))
        .groupBy(*address_key)
        .agg(count("*").alias("line_count"))
    )
    spellings = materialize(
        address_counts.withColumn("place", array(*map(spelling_key, address_key)))
    )
    address_struct = struct(
        *(col(column).alias(f"preferred_{column.lower()}") for column in address_key)
    )
    canonical_addresses = spellings.groupBy("place").agg(
        min_by(address_struct, struct(-col("line_count"), *address_key)).alias(
            "preferred"
        )
    )
    return join_lookup(spellings, canonical_addresses, ["place"]).select(
        *address_key, "line_count", "preferred.*"
    )


def cluster_customer_identities(export: DataFrame) -> DataFrame:
    """Cluster customer ids linked, directly or transitively, by a shared email or phone number.

    Each id is linked only to the smallest id with the same contact. A placeholder number shared by
    a million customers therefore produces a million edges instead of half a trillion pairs.
    """
    contact_keys = array(
        concat(lit("@"), normalize_text("e_mail")), extract_digits("phone_no")
    )
    # Contact details are PII, so only their digests are written to scratch space.
    contacts = materialize(
        export.filter(isnotnull("cust_id"))
        .select(col("cust_id").alias("node"), explode(contact_keys).alias("contact"))
        .distinct()
        .withColumn("contact", unhex(sha2("contact", 256)))
    )
    non_null_contacts = contacts.filter(isnotnull("contact"))
    shared_contacts = (
        non_null_contacts.groupBy("contact")
        .agg(F.min("node").alias("hub"), count("*").alias("customers"))
        .filter(col("customers") > 1)
    )
    labels = connected_components(
        join_lookup(non_null_contacts, shared_contacts, ["contact"]).select(
            "node", "hub"
        )
    )
    clusters = labels.groupBy("component").agg(
        F.min("node").alias("master"), count("*").alias("size")
    )
    cluster_assignments = join_lookup(labels, clusters, ["component"])
    return (
        contacts.select("node")
        .distinct()
        .join(cluster_assignments, "node", "left")
        .select(
            col("node").alias("Cust_Id"),
            coalesce("master", "node").alias("master_cust_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )

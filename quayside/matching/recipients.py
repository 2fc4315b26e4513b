"""Entity resolution for recipients, households and resellers across stored orders."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    translate,
    when,
)

from quayside.functions.contact import address_key, is_usable_phone
from quayside.matching.edit_distance import find_similar_pairs
from quayside.scaling.components import connected_components, build_shared_key_edges
from quayside.scaling.scratch import materialize

# The result of zero-padding a missing zip code.
PLACEHOLDER_ZIP = "00000"


def find_similar_recipients(orders: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs of recipients in the same zip code whose name and address differ by at most ``max_edits`` edits.

    Spaces and ASCII case are ignored. Each recipient is identified by its lowest order id.
    """
    name_and_address = concat_ws(
        "", "customer_first_name", "customer_last_name", "address"
    )
    text = translate(
        name_and_address, string.ascii_uppercase + " ", string.ascii_lowercase
    )
    recipients = (
        orders.filter(col("zip") != PLACEHOLDER_ZIP)
        .groupBy("zip", text.alias("text"))
        .agg(F.min("id").alias("id"))
    )
    return find_similar_pairs(recipients.filter("text != ''"), "zip", max_edits)


def cluster_households(orders: DataFrame) -> DataFrame:
    """Cluster orders that are linked transitively by a shared phone or address.

    Returns each order's ``cluster_id`` (the lowest order id in the cluster) and ``cluster_size``.
    """
    street = address_key("address")
    phone_contact = when(is_usable_phone("phone"), col("phone"))
    # Phones and address keys contain no spaces, so the space separator prevents collisions between contact types.
    address_contact = concat(nullif(street, lit("")), lit(" "), "zip")
    contacts = orders.select(
        "id", explode(array(phone_contact, address_contact)).alias("contact")
    )
    contacts = materialize(contacts.filter("contact IS NOT NULL"))

    components = connected_components(build_shared_key_edges(contacts, ["contact"]))
    return orders.join(components, "id", "left").selectExpr(
        "id",
        "coalesce(component, id) AS cluster_id",
        "coalesce(n_nodes, 1) AS cluster_size",
    )

import random

from pyspark.sql.functions import collect_list

from innledger.functions.rows import create_small_dataframe
from innledger.operators.cleaning import clean_bookings
from innledger.operators.components import connected_components
from innledger.operators.identity import identity_groups
from tests.building import raw
from tests.comparing import assert_same_rows, reference_connected_components


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1000)]
    edges += [("hub", f"spoke{n}") for n in range(1000)]
    edges += [tuple(map(str, rng.sample(range(900), 2))) for _ in range(500)]
    edges_df = create_small_dataframe(
        spark, [*edges, ("alone", "alone")], "src string, dst string"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_identity_groups_link_ids_transitively_and_ignore_placeholder_emails(spark):
    emails = [
        ("C9", "one@example.com"),
        ("C10", " ONE@example.com "),
        ("C10", "two@example.com"),
        ("C11", "two@example.com"),
        ("tab", "\ttwo@example.com"),
        ("upper", "É@example.com"),
        ("lower", "é@example.com"),
        (None, "one@example.com"),
        *((f"desk{n}", "desk@example.com") for n in range(3)),
    ]
    customers = raw(
        spark, "customers", *({"customer_id": c, "email": e} for c, e in emails)
    )
    bookings = raw(spark, "bookings", {"customer_id": "C9"}, {"customer_id": "C11"})
    singleton_ids = ["tab", "upper", "lower", "desk0", "desk1", "desk2"]
    assert_same_rows(
        identity_groups(customers, clean_bookings(bookings), placeholder_ids=2),
        [(c, "C10", 3, 800) for c in ("C9", "C10", "C11")]
        + [(c, c, 1, 0) for c in singleton_ids],
    )

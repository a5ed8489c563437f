"""Duplicate clusters over long chains of shared emails and phones."""

from shopledger.operators.customers import customer_duplicate_clusters


def test_a_long_chain_is_one_cluster(spark):
    # Made-up customers: each shares an email with one neighbour and a phone with the other.
    rows = [(i, f"c{(i + 1) // 2}@example.org", f"555000{i // 2:04d}") for i in range(200)]
    rows += [(500, None, None), (501, "@", "12")]
    found = customer_duplicate_clusters(
        spark.createDataFrame(rows, "customer_id bigint, email string, phone string")).collect()
    assert {r.customer_id for r in found} == set(range(200))
    assert {(r.cluster_id, r.cluster_size) for r in found} == {(0, 200)}

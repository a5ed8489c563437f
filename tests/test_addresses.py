"""Country spellings fold to one code; blank and missing countries form the NULL
row. Addresses are made up for the test."""

from shopledger.operators.customers import address_country_mix
from shopledger.schema import spec


def test_spellings_fold_and_blanks_are_missing(spark):
    rows = [(1, 1, " usa ", True), (2, 1, "US", False), (3, 2, "United States", True),
            (4, 3, "canada", None), (5, 3, "", True), (6, 4, None, False),
            (7, 5, "Fr", True)]
    addresses = spark.createDataFrame(
        [(a, c, "1 Main St", None, "Town", "ST", "00000", country, primary)
         for a, c, country, primary in rows], spec("shopper_address").schema)
    got = sorted((tuple(r) for r in address_country_mix(addresses).collect()),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("CA", 1, 1, 0, 1), ("FR", 1, 1, 1, 1), ("US", 3, 2, 2, 3),
                   (None, 2, 2, 1, 1)]

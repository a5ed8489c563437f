"""Model and segmentation queries over a table location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import models, recommend
from shopledger.operators import sales as sales_ops
from shopledger.session import run_dir
from shopledger.sources.tables import read_tables

AS_OF = dt.date(2025, 1, 1)
LATE_TRAIN_BEFORE = dt.datetime(2024, 1, 1)
LATE_SCORE_UNTIL = dt.datetime(2025, 1, 1)
REPURCHASE_CUTOFF = dt.datetime(2024, 7, 1)
REPURCHASE_HORIZON_END = dt.datetime(2024, 12, 31)


def late_shipment_model(spark: SparkSession, location: str, out: str | None = None
                        ) -> DataFrame:
    """Late-shipment probability for the 2024 orders that have a required date;
    trained on labelled orders before 2024 and stored under ``out``."""
    t = read_tables(spark, location)
    return models.late_shipment_model(spark, t["purchase_order"], t["order_line"],
                                      out or run_dir(spark, "late-shipment-model"),
                                      LATE_TRAIN_BEFORE, LATE_TRAIN_BEFORE, LATE_SCORE_UNTIL)


def repurchase_model(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Probability that a customer orders again in the second half of 2024."""
    t = read_tables(spark, location)
    return models.repurchase_model(spark, t["purchase_order"], t["order_line"],
                                   out or run_dir(spark, "repurchase-model"),
                                   REPURCHASE_CUTOFF, REPURCHASE_HORIZON_END)


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    rfm = sales_ops.rfm(t["shopper"], t["purchase_order"], t["order_line"], AS_OF)
    return models.customer_segments(rfm)


def product_recommendations(spark: SparkSession, location: str, out: str | None = None
                            ) -> DataFrame:
    """Ten products that each buying customer had not bought by mid-2024; the model and its
    hit share on later purchases are stored under ``out``."""
    t = read_tables(spark, location)
    return recommend.product_recommendations(
        spark, t["purchase_order"], t["order_line"], t["catalog_product"],
        out or run_dir(spark, "product-recommendations"), REPURCHASE_CUTOFF)

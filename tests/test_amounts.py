"""The largest amounts that the declared precisions hold."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailyard.functions.columns import fits_decimal


@pytest.mark.parametrize("precision, limit", [(12, 10**10), (14, 10**12)])
def test_cents_below_the_limit_fit(spark, precision, limit):
    cent = Decimal("0.01")
    values = [(limit - cent, True), (cent - limit, True), (Decimal(limit), False), (-Decimal(limit), False), (None, None)]
    df = spark.createDataFrame([(v, w) for v, w in values], "amount decimal(18,2), want boolean")
    assert df.where(~F.expr("want").eqNullSafe(fits_decimal("amount", precision))).count() == 0

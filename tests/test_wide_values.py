"""Values too wide for their column: every input line ends in the result or in the rejects with a reason."""

from __future__ import annotations

import os
from decimal import Decimal as D

from lotwise.operators import costing

INBOX = "path string, line_no int, line string"


def feed_line(code: str, cost: int, price: int) -> str:
    return f"{code:<10}{'L1':<8}20260815{cost:09d}{price:09d}{1:09d}"


def test_wide_price_list_numbers_are_null(spark):
    typed = [("12345678901234", "10", "5"), ("9" * 24, "9" * 24, "1"), ("9" * 40, "1", "2"), ("10", "0", "9999999999.999"),
             ("0.01", "0", "9999999999"), ("10", "50", "")]
    lines = spark.createDataFrame([(1, n, *t) for n, t in enumerate(typed)],
                                  "purchase_id bigint, line_no int, unit_cost string, markup_pct string, sale_price string")
    found = {r.line_no: tuple(r)[2:] for r in costing.complete_price_list(lines).collect()}
    assert found == {0: (None, D("10.00"), None), 1: (None, None, None), 2: (None, D("1.00"), D("2.00")),
                     3: (D("10.00"), None, None), 4: (D("0.01"), None, D("9999999999.00")),
                     5: (D("10.00"), D("50.00"), D("15.00"))}

"""Table schemas of the shop data model.

Money is ``decimal(10,2)``, percentages ``decimal(5,2)``, keys ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

TABLES: dict[str, T.StructType] = {
    "products": _schema(("product_id", L), ("barcode", S), ("name", S), ("category", S),
                        ("sale_price", MONEY), ("markup_pct", PCT)),
    "suppliers": _schema(("supplier_id", L), ("name", S), ("tax_number", S), ("phone", S)),
    "lots": _schema(("lot_id", L), ("product_id", L), ("supplier_id", L), ("quantity", I),
                    ("unit_cost", MONEY), ("expiry_date", D), ("location", S), ("received_date", D),
                    ("status", S)),
    "alerts": _schema(("alert_id", L), ("lot_id", L), ("status", S)),
    "sale_requests": _schema(("request_id", L), ("product_id", L), ("user_id", L), ("quantity", I),
                             ("ts", TS)),
    "scan_reads": _schema(("read_id", L), ("device_id", L), ("code", S), ("ts", TS)),
    "price_history": _schema(("product_id", L), ("as_of", D), ("avg_cost", MONEY), ("markup_pct", PCT),
                             ("origin", S)),
    "purchases": _schema(("purchase_id", L), ("supplier_id", L), ("created_at", TS)),
    "purchase_lines": _schema(("purchase_id", L), ("line_no", I), ("product_id", S), ("name", S),
                              ("category", S), ("unit_cost", S), ("sale_price", S), ("markup_pct", S),
                              ("entry_type", S), ("units", S), ("units_per_pack", S), ("packs", S),
                              ("zone", S), ("slot", S), ("has_expiry", S), ("expiry_date", S)),
    "category_rules": _schema(("base_category", S), ("related_category", S)),
    "staff_signups": _schema(("signup_id", L), ("name", S), ("email", S), ("phone", S), ("username", S),
                             ("role", S), ("signed_at", TS)),
    "inbox_lines": _schema(("path", S), ("line_no", I), ("line", S)),
    # Tables the jobs write.
    "sales": _schema(("sale_id", L), ("user_id", L), ("subtotal", MONEY), ("total", MONEY)),
    "sale_lines": _schema(("sale_id", L), ("product_id", L), ("lot_id", L), ("quantity", I),
                          ("sale_price", MONEY), ("total_cost", MONEY)),
    "offers": _schema(("offer_id", L), ("name", S), ("bundle_price", MONEY), ("markup_pct", PCT)),
    "offer_items": _schema(("offer_id", L), ("product_id", L), ("quantity", I)),
    "persons": _schema(("person_id", L), ("name", S), ("email", S), ("phone", L)),
    "users": _schema(("user_id", L), ("username", S), ("role", S), ("person_id", L), ("status", S)),
}

# Text columns that carry raw input exactly as delivered. Conforming leaves
# them untouched: fixed-width lines keep their padding, scanner codes and
# purchase form fields keep what was typed, because their parsers define
# their own trimming.
RAW_TEXT: dict[str, frozenset[str]] = {
    "inbox_lines": frozenset({"line"}),
    "scan_reads": frozenset({"code"}),
    "purchase_lines": frozenset(TABLES["purchase_lines"].fieldNames()) - {"purchase_id", "line_no"},
}

ITEM = T.StructType([T.StructField("product_id", L, True), T.StructField("quantity", I, True)])
ITEMS = T.ArrayType(ITEM, True)

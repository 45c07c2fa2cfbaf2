"""A tiny hand-checked set of input tables and the values the analytics must produce from them.

Every header line has category C and class B; the detail sheet has one row per
family, so header line 6 only repeats KEN.  "GB" stands for the blend origin
'Guatemala, Brazil ' (trailing space included).
"""

from __future__ import annotations

GB = "Guatemala, Brazil "

HEADER = [
    (1, "C", "B", "KEN", "Kenya AA"),
    (2, "C", "B", "KEG", "Kenya Geisha"),
    (3, "C", "B", "KEP", "Kenya Peaberry"),
    (4, "C", "B", "HSE", "House"),
    (5, "C", "B", "HSEP4", "House pack"),
    (6, "C", "B", "KEN", "Duplicate"),
]
DETAIL = [
    (1, "KEN", "Kenya", "Light", "Microlot", None, "$4.00"),
    (2, "KEG", "Kenya", "LIGHT", "Geisha", None, None),
    (3, "KEP", "Kenya", "Medium", "Evergreen", None, "$6.00"),
    (4, "HSE", GB, "Dark", None, None, None),
    (5, "HSEP4", GB, "Dark", "Seasonal", None, None),
]
OBSERVED = [
    ("CBKEN.12.WB", "Kenya AA 12oz", 1),
    ("CBKEG.25.WB", "Kenya Geisha 2.5oz", 2),
    ("CBHSE.05.WB", "House 5lb", 3),
    ("CBHSEP4.08.WB", "House pack", 4),
    ("CBCRI.25.WB", "Costa Rica 2.5lb", 5),
    ("CBCRI.25.GR", "Costa Rica 2.5oz", 6),
    ("CBXXX.12.WB", None, 7),
]
TRANSACTIONS = [
    (1, "2015-01-01", "CBKEN.12.WB", 4.0, 15.0, 60.0, "Wholesale", "Cafe", 10),
    (2, "2015-01-20", "CBKEN.12.WB", 8.0, None, 96.0, "Wholesale", None, 11),
    (3, "2015-03-05", "CBCRI.25.WB", 2.0, 30.0, 60.0, "Wholesale", "Cafe", 10),
    (4, "2015-01-10", "CBHSEP4.08.WB", 1.0, 36.0, 36.0, "DTC", None, None),
    (5, "2015-01-11", "CBHSE.05.WB", -1.0, 50.0, -50.0, "Wholesale", "Internal", 12),
    (6, "2015-01-12", "CBKEN.12.WB", 0.0, 15.0, 0.0, "DTC", None, None),
    (7, "2017-09-01", "CBKEN.12.WB", 1.0, 15.0, 15.0, "DTC", None, None),
    (8, "junk", "CBKEN.12.WB", 1.0, 15.0, 15.0, "DTC", None, None),
    (9, "2015-01-13", "NOSKU", 1.0, 15.0, 15.0, "DTC", None, None),
]
CUSTOMERS = [
    (1, 1, "2014-12-31"),
    (2, 2, "2015-01-05"),
    (3, 3, "2015-03-02"),
    (4, 3, "2015-01-09"),
    (5, 1, "2015-03-20"),
]

SCHEMAS = {
    "sku_header": "row_ord bigint, category string, class string, subclass string, sub_name string",
    "sku_detail": "row_ord bigint, subclass string, origin string, roast_level string, type string, "
    "blend string, cost string",
    "observed_skus": "sku string, item_name string, row_ord bigint",
    "transaction_lines": "line_id bigint, created_at string, sku string, quantity double, price double, "
    "line_item_net_sales double, source string, unit_type string, customer_id bigint",
    "customer_log": "log_id bigint, customer_id bigint, created_at string",
}


def write_tables(spark, folder: str, tables: dict | None = None) -> str:
    """Write the golden tables (or replacements given in ``tables``) as Parquet under ``folder``."""
    rows = {
        "sku_header": HEADER,
        "sku_detail": DETAIL,
        "observed_skus": OBSERVED,
        "transaction_lines": TRANSACTIONS,
        "customer_log": CUSTOMERS,
    }
    rows.update(tables or {})
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

"""Declared schemas of the source tables.

Codes, identifiers and date keys are strings (leading zeros matter and date keys
may hold the month-opening key ``yyyyMM00``); money is ``decimal(18,2)`` and
quantities ``decimal(18,3)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
QTY = DecimalType(18, 3)
RATIO = DecimalType(18, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


def _strings(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


ITEM_MASTER = _schema(
    *_strings("item_no", "full_name", "unit", "standard", "commodity_type", "tax_type"),
    ("chain_price", MONEY),
    ("model_price", MONEY),
    ("package_chain_price", MONEY),
    ("package_model_price", MONEY),
    ("chain_tax", MONEY),
    ("model_tax", MONEY),
    ("package_chain_tax", MONEY),
    ("package_model_tax", MONEY),
    *_strings("maker", "origin", "barcode", "use_yn", "reg_date", "remark"),
)

STORE_ACCOUNT = _schema(
    *_strings(
        "chain_no", "full_name", "chain_type", "model_chain_type", "rechain_no",
        "contract_no", "open_date", "close_date",
    )
)

WAREHOUSE = _schema(*_strings("whouse_no", "whouse_name", "chain_no", "whouse_kind"))

EMPLOYEE = _schema(*_strings("ks_sabun", "ks_name", "ks_busor", "ks_edate", "ks_gubun"))

PAY_TERMS = _schema(
    *_strings("inout_sw_nm", "inout_type"),
    ("inout_pay", MONEY),
    *_strings("inout_indate", "inout_chain_no", "inout_sw_jikchak", "inout_gubun"),
)

OPENING_STOCK = _schema(
    *_strings("condate", "whouse_no", "item_no"), ("mat_qty", QTY), ("mat_amt", MONEY)
)

DELIVERY_LINE = _schema(
    ("out_no", StringType()),
    ("out_seq", IntegerType()),
    *_strings("out_date", "out_gubun", "out_whouse", "customer", "item_no", "item_type"),
    ("out_qty", QTY),
    ("sub_amt", MONEY),
    ("tax_amt", MONEY),
    ("tot_amt", MONEY),
    ("p_cost", MONEY),
    ("reg_dt", TimestampType()),
)

RETURN_LINE = _schema(
    *_strings("ret_no", "ret_date", "ret_whouse", "chain", "item_no", "item_type"),
    ("ret_qty", QTY),
    ("sub_amt", MONEY),
    ("tax_amt", MONEY),
    ("tot_amt", MONEY),
    ("p_cost", MONEY),
    ("reg_dt", TimestampType()),
)

STOCK_MOVE = _schema(
    *_strings("move_no", "move_kind", "move_date", "whouse_no", "from_whouse", "item_no"),
    ("qty", QTY),
    ("amt", MONEY),
    ("reg_dt", TimestampType()),
)

AR_LEDGER = _schema(
    *_strings("condate", "chain_no"),
    *[
        (n, MONEY)
        for n in (
            "chaamt", "daeamt", "foodlineamt", "royaltyamt", "posamt", "advamt",
            "etcamt", "callamt", "cashamt", "cardamt", "ticketamt",
        )
    ],
)

ORDER_LINE = _schema(
    *_strings("line", "channel", "date", "chain_no", "item_no", "unit"),
    ("qty", QTY),
    *_strings("time", "remark", "proc_fg", "out_date", "shop_no"),
    ("reg_dt", TimestampType()),
)

SHIFT = _schema(
    *_strings(
        "work_sawon", "work_date", "work_fwork", "work_twork", "hue_time_n",
        "total_time", "holiday",
    )
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "item_master": ITEM_MASTER,
    "store_account": STORE_ACCOUNT,
    "warehouse": WAREHOUSE,
    "employee": EMPLOYEE,
    "pay_terms": PAY_TERMS,
    "opening_stock": OPENING_STOCK,
    "delivery_line": DELIVERY_LINE,
    "return_line": RETURN_LINE,
    "stock_move": STOCK_MOVE,
    "ar_ledger": AR_LEDGER,
    "order_line": ORDER_LINE,
    "shift": SHIFT,
}

# Date-key columns of each table, in the yyyyMMdd text form.
DATE_KEY_COLUMNS: list[tuple[str, str]] = [
    ("opening_stock", "condate"),
    ("delivery_line", "out_date"),
    ("return_line", "ret_date"),
    ("stock_move", "move_date"),
    ("ar_ledger", "condate"),
    ("order_line", "date"),
    ("order_line", "out_date"),
    ("shift", "work_date"),
]

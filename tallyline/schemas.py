"""Column layouts of the seller's export datasets and of the typed tables built from them.

Every raw export cell is text. The lists below say which columns each job keeps and how each
typed column is read. Names are the English business names used throughout the library.
"""

from __future__ import annotations

# Spellings the exporters use for an empty cell; a cell equal to one of them is a null.
NULL_TOKENS = ("", "--", "NULL", "Null", "null", "n/a", "na", "N/A", "NA", "NaN", "nan", "\t")

# The exporter writes this text ("fetch failed") when it could not read a buyer-side value.
FETCH_FAILED_MARKER = "获取失败"

# Lineage columns that every export row carries.
LINEAGE = ("source_dir", "source_file", "source_row")

# The 56 data columns of an order export file, in file order.
ORDER_DATA_COLUMNS = (
    "order_id", "sub_order_id", "line_status", "ordered_at", "paid_at", "shipped_at", "closed_at",
    "item_id", "sku_id", "item_attrs", "merchant_code", "item_title", "quantity", "province", "city",
    "district", "tracking_no", "line_tracking_no", "total_price", "price", "unit_price", "list_price",
    "purchase_price", "amount_payable", "shipping_fee", "amount_received", "points_used",
    "rebate_amount", "staged_pay_status", "staged_paid_amount", "instalments", "refund_status",
    "refund_goods_status", "refund_requested_at", "refund_updated_at", "refund_amount",
    "refund_stage", "refund_reason", "return_required", "return_tracking_no", "discount_share",
    "discount_amount", "discount_detail", "buyer_message", "seller_note", "seller_flag",
    "buyer_reviewed", "payment_txn_id", "image_url", "item_url", "seller_reviewed",
    "presale_ship_by", "order_shipped_at", "total_units", "cod_fee", "card_amount",
)

ORDER_TIME_COLUMNS = (
    "ordered_at", "paid_at", "shipped_at", "closed_at", "refund_requested_at", "refund_updated_at",
)
ORDER_COUNT_COLUMNS = ("quantity", "instalments")
ORDER_MONEY_COLUMNS = (
    "total_price", "price", "unit_price", "list_price", "purchase_price", "amount_payable",
    "shipping_fee", "amount_received", "points_used", "rebate_amount", "staged_paid_amount",
    "refund_amount", "discount_share", "discount_amount",
)

# The stored order table: shop, the order columns kept on load, and the download time.
ORDER_STORED_COLUMNS = (
    "shop", "order_id", "sub_order_id", "line_status", "ordered_at", "paid_at", "shipped_at",
    "closed_at", "item_id", "sku_id", "item_attrs", "merchant_code", "item_title", "quantity",
    "province", "city", "district", "tracking_no", "line_tracking_no", "total_price", "price",
    "unit_price", "list_price", "purchase_price", "amount_payable", "shipping_fee",
    "amount_received", "points_used", "rebate_amount", "staged_pay_status", "staged_paid_amount",
    "instalments", "refund_status", "refund_goods_status", "refund_requested_at",
    "refund_updated_at", "refund_amount", "refund_stage", "refund_reason", "return_required",
    "return_tracking_no", "discount_share", "discount_amount", "discount_detail", "buyer_message",
    "seller_note", "seller_flag", "buyer_reviewed", "payment_txn_id", "downloaded_at",
)

# Extra typed columns that only the full export keeps.
EXPORT_EXTRA_TIME_COLUMNS = ("order_shipped_at",)
EXPORT_EXTRA_MONEY_COLUMNS = ("cod_fee", "card_amount")
EXPORT_DOUBLE_COLUMNS = ("total_units",)

SETTLEMENT_DATA_COLUMNS = (
    "promoter", "leader", "plan", "created_at", "received_at", "settled_at", "item_id",
    "item_title", "units", "deal_amount", "service_rate", "commission_rate", "commission",
    "service_fee", "order_id", "sub_order_id",
)
SETTLEMENT_TIME_COLUMNS = ("created_at", "received_at", "settled_at")
SETTLEMENT_COUNT_COLUMNS = ("units",)
SETTLEMENT_MONEY_COLUMNS = ("deal_amount", "commission", "service_fee")
SETTLEMENT_STORED_COLUMNS = (
    "shop", "promoter", "leader", "plan", "created_at", "received_at", "settled_at", "item_id",
    "units", "deal_amount", "commission", "service_fee", "order_id", "sub_order_id",
)

DISPUTE_DATA_COLUMNS = (
    "order_id", "sub_order_id", "item_title", "dispute_status", "order_settled_at",
    "dispute_created_at", "completed_at", "refunded_deal", "refunded_fee", "refunded_commission",
)
DISPUTE_TIME_COLUMNS = ("order_settled_at", "completed_at")
DISPUTE_MONEY_COLUMNS = ("refunded_deal", "refunded_fee", "refunded_commission")
DISPUTE_STORED_COLUMNS = (
    "shop", "order_id", "sub_order_id", "dispute_status", "order_settled_at", "completed_at",
    "refunded_deal", "refunded_fee", "refunded_commission",
)

# Columns of the published order mart, in order.
MART_COLUMNS = (
    "order_id", "sub_order_id", "line_status", "ordered_at", "paid_at", "shipped_at", "closed_at",
    "province", "city", "district", "item_id", "sku_id", "quantity", "purchase_price",
    "amount_payable", "refund_requested_at", "refund_updated_at", "refund_amount", "refund_reason",
    "buyer_reviewed", "promoter", "leader", "settled_at", "net_deal", "net_commission",
    "net_service_fee", "coupon_info", "coupon_type", "coupon_group", "voucher_type", "is_paid",
    "is_affiliate", "is_shipped", "is_refunded", "is_closed", "used_voucher", "province_abbr",
    "latitude", "longitude", "product_group", "bundle_units", "voucher_amount",
)

# Presence flags of the mart: flag name and the column whose presence it records.
PRESENCE_FLAGS = (
    ("is_paid", "paid_at"),
    ("is_affiliate", "settled_at"),
    ("is_shipped", "shipped_at"),
    ("is_refunded", "refund_amount"),
    ("is_closed", "closed_at"),
    ("used_voucher", "voucher_type"),
)

# Display labels of true and false in published tables ("yes" and "no").
YES_LABEL = "是"
NO_LABEL = "否"

MONEY_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(29,2)"

"""Reference SQL (DuckDB dialect) that states what several jobs return.

The statements read the seller's tables registered as views under their own names and are
built from the same column lists as the jobs. Tests run them in DuckDB and compare the rows
with the Spark jobs; they are a second, independent statement of the rules, not a code path
of the library.
"""

from __future__ import annotations

from tallyline.schemas import (
    DISPUTE_DATA_COLUMNS,
    DISPUTE_MONEY_COLUMNS,
    DISPUTE_TIME_COLUMNS,
    FETCH_FAILED_MARKER,
    NULL_TOKENS,
    ORDER_COUNT_COLUMNS,
    ORDER_DATA_COLUMNS,
    ORDER_MONEY_COLUMNS,
    ORDER_STORED_COLUMNS,
    ORDER_TIME_COLUMNS,
    SETTLEMENT_COUNT_COLUMNS,
    SETTLEMENT_DATA_COLUMNS,
    SETTLEMENT_MONEY_COLUMNS,
    SETTLEMENT_TIME_COLUMNS,
)

ROOT = "/data/seller/raw"
YEAR = "2025"


def _lit(s: str) -> str:
    if s == "\t":
        return "chr(9)"
    return "'" + s.replace("'", "''") + "'"


TOKENS = ", ".join(_lit(t) for t in NULL_TOKENS)


def _nullcell(c: str, marker: bool = False) -> str:
    extra = f" OR {c} = {_lit(FETCH_FAILED_MARKER)}" if marker else ""
    return f"CASE WHEN {c} IN ({TOKENS}){extra} THEN NULL ELSE {c} END"


def _time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y/%m/%d %H:%M') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y/%m/%d') END"
    )


def _money(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN try_cast({c} AS DECIMAL(19,2)) END"
    )


def _count(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS BIGINT) END"


def _shop() -> str:
    return (
        f"CASE WHEN starts_with(source_dir, '{ROOT}/') "
        f"THEN string_split(substr(source_dir, {len(ROOT) + 2}), '/')[2] END"
    )


def _valid(times, counts, money) -> str:
    parts = [f"({c} IS NULL OR {_time(c)} IS NOT NULL)" for c in times]
    parts += [f"({_count(c)} IS NOT NULL)" for c in counts]
    parts += [f"({c} IS NULL OR {_money(c)} IS NOT NULL)" for c in money]
    return " AND ".join(parts) if parts else "TRUE"


def _typed_select(columns, times, counts, money) -> str:
    out = []
    for c in columns:
        if c in times:
            out.append(f"{_time(c)} AS {c}")
        elif c in counts:
            out.append(f"{_count(c)} AS {c}")
        elif c in money:
            out.append(f"{_money(c)} AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


def _orders_kept() -> str:
    """Order snapshots after the row rules and typing (rejected rows removed)."""
    cells = ", ".join(f"{_nullcell(c, marker=True)} AS {c}" for c in ORDER_DATA_COLUMNS)
    blank = "COALESCE(" + ", ".join(ORDER_DATA_COLUMNS) + ") IS NOT NULL"
    typed = _typed_select(ORDER_DATA_COLUMNS, ORDER_TIME_COLUMNS, ORDER_COUNT_COLUMNS, ORDER_MONEY_COLUMNS)
    return f"""
o_clean AS (
  SELECT {cells}, source_dir, source_file, source_row
  FROM order_exports
  WHERE NOT (order_id IS NULL OR order_id IN ({TOKENS}))
    AND NOT (sub_order_id IS NULL OR sub_order_id IN ({TOKENS}))
),
o_rows AS (
  SELECT *, {_shop()} AS shop,
         strptime('{YEAR}' || substr(source_file, 13, 8), '%Y%m%d%H%M') AS downloaded_at
  FROM o_clean WHERE {blank}
),
o_typed AS (
  SELECT {typed}, shop, downloaded_at, source_dir, source_file, source_row
  FROM o_rows
  WHERE {_valid(ORDER_TIME_COLUMNS, ORDER_COUNT_COLUMNS, ORDER_MONEY_COLUMNS)}
)"""


def _current_lines() -> str:
    cols = ", ".join(ORDER_STORED_COLUMNS)
    return f"""{_orders_kept()},
lines AS (
  SELECT {cols} FROM o_typed
  QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY order_id DESC NULLS LAST,
          downloaded_at DESC NULLS LAST, source_file DESC NULLS LAST, source_row DESC NULLS LAST) = 1
)"""


def _affiliate_rows(name, table, columns, required, times, counts, money) -> str:
    cells = ", ".join(f"{_nullcell(c)} AS {c}" for c in columns)
    blank = "COALESCE(" + ", ".join(columns) + ") IS NOT NULL"
    req = " AND ".join(f"{c} IS NOT NULL" for c in required)
    part = ", ".join(columns)
    stripped = ", ".join(
        f"replace({c}, chr(9), '') AS {c}" if c in ("order_id", "sub_order_id") else c for c in columns
    )
    typed = _typed_select(columns, times, counts, money)
    return f"""
{name}_clean AS (
  SELECT {cells}, source_dir, source_file, source_row FROM {table}
),
{name}_kept AS (
  SELECT * FROM {name}_clean WHERE {blank} AND {req}
  QUALIFY row_number() OVER (PARTITION BY source_dir, source_file, {part} ORDER BY source_row) = 1
),
{name}_stripped AS (
  SELECT {stripped}, {_shop()} AS shop, source_dir, source_file, source_row FROM {name}_kept
),
{name}_typed AS (
  SELECT {typed}, shop, source_dir, source_file, source_row FROM {name}_stripped
  WHERE {_valid(times, counts, money)}
)"""


def _settlements() -> str:
    return _affiliate_rows(
        "s", "settlement_exports", SETTLEMENT_DATA_COLUMNS, ["settled_at", "promoter"],
        SETTLEMENT_TIME_COLUMNS, SETTLEMENT_COUNT_COLUMNS, SETTLEMENT_MONEY_COLUMNS,
    )


def _refunds() -> str:
    return _affiliate_rows(
        "d", "dispute_exports", DISPUTE_DATA_COLUMNS, ["completed_at"], DISPUTE_TIME_COLUMNS, (), DISPUTE_MONEY_COLUMNS
    ) + """,
refunds AS (
  SELECT * FROM d_typed
  QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY order_id DESC NULLS LAST,
          completed_at DESC NULLS LAST, source_file DESC NULLS LAST, source_row DESC NULLS LAST) = 1
)"""


def _net_affiliate() -> str:
    return f"""{_settlements()},
{_refunds()},
s_latest AS (
  SELECT * FROM s_typed
  QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY settled_at DESC NULLS LAST,
          deal_amount DESC NULLS LAST, commission DESC NULLS LAST, service_fee DESC NULLS LAST,
          promoter DESC NULLS LAST, leader DESC NULLS LAST, plan DESC NULLS LAST) = 1
),
joined AS (
  SELECT s.sub_order_id, s.promoter, s.leader, s.plan, s.settled_at, s.deal_amount, s.commission,
         s.service_fee, r.completed_at, r.refunded_deal, r.refunded_commission, r.refunded_fee
  FROM s_latest s LEFT JOIN refunds r ON r.sub_order_id = s.sub_order_id
),
aff AS (
  SELECT sub_order_id, promoter, leader, plan, settled_at,
         CAST(COALESCE(deal_amount, 0) - COALESCE(refunded_deal, 0) AS DECIMAL(19,2)) AS net_deal,
         CAST(COALESCE(commission, 0) - COALESCE(refunded_commission, 0) AS DECIMAL(19,2)) AS net_commission,
         CAST(COALESCE(service_fee, 0) - COALESCE(refunded_fee, 0) AS DECIMAL(19,2)) AS net_service_fee
  FROM joined
)"""


INGEST_ORDERS = f"""WITH {_current_lines()}
SELECT * FROM lines"""

INGEST_SETTLEMENTS = f"""WITH {_settlements()}
SELECT shop, promoter, leader, plan, created_at, received_at, settled_at, item_id, units, deal_amount,
       commission, service_fee, order_id, sub_order_id FROM s_typed"""

INGEST_REFUNDS = f"""WITH {_refunds()}
SELECT shop, order_id, sub_order_id, dispute_status, order_settled_at, completed_at, refunded_deal,
       refunded_fee, refunded_commission FROM refunds"""

NET_AFFILIATE = f"""WITH {_net_affiliate()}
SELECT * FROM aff"""

COMMISSION_AFTER_REFUNDS = f"""WITH {_current_lines()}, {_net_affiliate()}
SELECT l.sub_order_id, l.order_id, a.promoter, a.settled_at, a.net_deal, a.net_commission,
       a.net_service_fee, l.paid_at IS NOT NULL AS is_paid, a.settled_at IS NOT NULL AS is_affiliate
FROM lines l LEFT JOIN aff a ON a.sub_order_id = l.sub_order_id"""


def _places(source: str) -> str:
    return f"""
pass1 AS (
  SELECT x.*,
         CASE WHEN al.to_province IS NOT NULL THEN al.to_province ELSE x.province END AS p1,
         CASE WHEN al.to_province IS NOT NULL THEN al.to_city ELSE x.city END AS c1
  FROM {source} x LEFT JOIN place_aliases al ON al.alias_key = x.province || x.district
),
pass2 AS (
  SELECT y.*,
         CASE WHEN al.to_province IS NOT NULL THEN al.to_province ELSE y.p1 END AS p2,
         CASE WHEN al.to_province IS NOT NULL THEN al.to_city ELSE y.c1 END AS c2
  FROM pass1 y LEFT JOIN place_aliases al ON al.alias_key = y.p1 || y.c1
)"""


STANDARDIZE_PLACES = f"""WITH {_current_lines()}, {_places('lines')}
SELECT sub_order_id, p2 AS province, c2 AS city, district FROM pass2"""


def _mart() -> str:
    yes, no = "'是'", "'否'"
    flags = [
        ("is_paid", "paid_at"), ("is_affiliate", "settled_at"), ("is_shipped", "shipped_at"),
        ("is_refunded", "refund_amount"), ("is_closed", "closed_at"), ("used_voucher", "voucher_type"),
    ]
    flag_sql = ", ".join(f"CASE WHEN {src} IS NOT NULL THEN {yes} ELSE {no} END AS {name}" for name, src in flags)
    return f"""{_current_lines()}, {_net_affiliate()},
coupons AS (
  SELECT order_id, coupon_info, coupon_type, coupon_group, voucher_type, {_money('voucher_amount')} AS voucher_amount
  FROM coupon_lookup
),
enriched AS (
  SELECT l.*, a.promoter, a.leader, a.settled_at, a.net_deal, a.net_commission, a.net_service_fee,
         c.coupon_info, c.coupon_type, c.coupon_group, c.voucher_type, c.voucher_amount,
         p.promoter_type, p.channel, p.signed_on, p.tier
  FROM lines l
  LEFT JOIN aff a ON a.sub_order_id = l.sub_order_id
  LEFT JOIN coupons c ON c.order_id = l.order_id
  LEFT JOIN promoter_lookup p ON p.promoter = a.promoter
),
flagged AS (SELECT *, {flag_sql} FROM enriched),
{_places('flagged')},
cities AS (
  SELECT province || city AS city_key, province_abbr,
         TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
  FROM city_lookup
),
products AS (
  SELECT item_id || sku_id AS product_key, product_group, TRY_CAST(bundle_units AS DOUBLE) AS bundle_units,
         cost_price, listed_on
  FROM product_lookup
),
full_rows AS (
  SELECT z.order_id, z.sub_order_id, z.line_status, z.ordered_at, z.paid_at, z.shipped_at, z.closed_at,
         z.p2 AS province, z.c2 AS city, z.district, z.item_id, COALESCE(z.sku_id, '-') AS sku_id, z.quantity,
         z.purchase_price, z.amount_payable, z.refund_requested_at, z.refund_updated_at, z.refund_amount,
         z.refund_reason, z.buyer_reviewed, z.promoter, z.leader, z.settled_at, z.net_deal, z.net_commission,
         z.net_service_fee, z.coupon_info, z.coupon_type, z.coupon_group, z.voucher_type, z.is_paid,
         z.is_affiliate, z.is_shipped, z.is_refunded, z.is_closed, z.used_voucher, ci.province_abbr,
         ci.latitude, ci.longitude, pr.product_group, pr.bundle_units, z.voucher_amount, z.promoter_type,
         z.channel, z.signed_on, z.tier, pr.cost_price, pr.listed_on
  FROM pass2 z
  LEFT JOIN cities ci ON ci.city_key = z.p2 || z.c2
  LEFT JOIN products pr ON pr.product_key = z.item_id || COALESCE(z.sku_id, '-')
)"""


_MART_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "order_id", "line_status", "paid_at", "shipped_at", "closed_at", "province", "city", "district", "item_id",
        "sku_id", "quantity", "purchase_price", "amount_payable", "refund_requested_at", "refund_updated_at",
        "refund_amount", "refund_reason", "buyer_reviewed", "promoter", "leader", "settled_at", "net_deal",
        "net_commission", "net_service_fee", "coupon_info", "coupon_type", "coupon_group", "voucher_type",
        "is_paid", "is_affiliate", "is_shipped", "is_refunded", "is_closed", "used_voucher", "province_abbr",
        "latitude", "longitude", "product_group", "bundle_units", "promoter_type", "channel", "signed_on",
        "tier", "cost_price", "listed_on",
    )
)

ORDER_MART = f"""WITH {_mart()}
SELECT * REPLACE (
  CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY ordered_at DESC NULLS LAST,
       sub_order_id DESC NULLS LAST, voucher_amount DESC NULLS LAST, {_MART_ORDER}) = 1
       THEN voucher_amount END AS voucher_amount)
FROM full_rows"""

UNMAPPED_COUPONS = f"""WITH {_mart()}
SELECT order_id, ordered_at, discount_detail FROM flagged WHERE coupon_group IS NULL"""

UNMAPPED_PLACES = f"""WITH {_mart()}
SELECT province, city, district, order_id FROM full_rows WHERE province_abbr IS NULL"""

UNMAPPED_PRODUCTS = f"""WITH {_mart()}
SELECT item_id, sku_id, order_id FROM full_rows WHERE product_group IS NULL"""

PROMOTER_ROSTER = f"""WITH {_mart()}
SELECT promoter, leader, net_deal FROM flagged WHERE settled_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY promoter ORDER BY leader DESC NULLS FIRST, net_deal DESC NULLS FIRST) = 1"""

MONTHLY_CASH_FLOW = f"""WITH {_current_lines()}, {_settlements()}, {_refunds()},
kept AS (
  SELECT * FROM s_typed
  QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY settled_at DESC NULLS LAST,
          deal_amount DESC NULLS LAST, commission DESC NULLS LAST, service_fee DESC NULLS LAST,
          promoter DESC NULLS LAST, leader DESC NULLS LAST, plan DESC NULLS LAST, shop DESC NULLS LAST) = 1
),
moved AS (
  SELECT shop, paid_at AS moved_at, amount_payable AS a, 0 AS b, 0 AS c, 0 AS d FROM lines
  UNION ALL SELECT shop, refund_updated_at, 0, refund_amount, 0, 0 FROM lines
  UNION ALL SELECT shop, settled_at, 0, 0, COALESCE(commission, 0) + COALESCE(service_fee, 0), 0 FROM kept
  UNION ALL SELECT k.shop, r.completed_at, 0, 0, 0, COALESCE(refunded_commission, 0) + COALESCE(refunded_fee, 0)
            FROM kept k JOIN refunds r USING (sub_order_id)
),
months AS (
  SELECT shop, strftime(moved_at, '%Y-%m') AS month, CAST(COALESCE(sum(a), 0) AS DECIMAL(29,2)) AS received,
         CAST(COALESCE(sum(b), 0) AS DECIMAL(29,2)) AS refunded, CAST(COALESCE(sum(c), 0) AS DECIMAL(29,2)) AS affiliate_cost,
         CAST(COALESCE(sum(d), 0) AS DECIMAL(29,2)) AS clawed_back
  FROM moved WHERE moved_at IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(received - refunded - affiliate_cost + clawed_back AS DECIMAL(38,2)) AS net,
       CAST(sum(received - refunded - affiliate_cost + clawed_back) OVER (PARTITION BY shop ORDER BY month) AS DECIMAL(38,2)) AS balance
FROM months"""

SALES_CUBE = f"""WITH {_current_lines()}, {_places('lines')},
matched AS (
  SELECT z.sub_order_id, max(z.p2) AS province, max(p.product_group) AS product_group
  FROM pass2 z LEFT JOIN product_lookup p ON p.item_id || p.sku_id = z.item_id || COALESCE(z.sku_id, '-')
  GROUP BY z.sub_order_id
),
sold AS (
  SELECT l.*, strftime(l.ordered_at, '%Y-%m') AS month, m.province AS place, m.product_group
  FROM lines l JOIN matched m ON m.sub_order_id IS NOT DISTINCT FROM l.sub_order_id WHERE l.paid_at IS NOT NULL
)
SELECT concat_ws('+', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(shop) = 0 THEN 'shop' END,
                 CASE WHEN GROUPING(place) = 0 THEN 'province' END,
                 CASE WHEN GROUPING(product_group) = 0 THEN 'product_group' END) AS level,
       month, shop, place AS province, product_group, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(COALESCE(sum(quantity), 0) AS DECIMAL(29,0)) AS units,
       CAST(COALESCE(sum(amount_payable), 0) AS DECIMAL(29,2)) AS paid_amount,
       CAST(COALESCE(sum(refund_amount), 0) AS DECIMAL(29,2)) AS refunded_amount
FROM sold GROUP BY CUBE (month, shop, place, product_group) HAVING count(*) > 0"""

REFUND_ALERTS = f"""WITH {_current_lines()},
weeks AS (
  SELECT item_id, CAST(date_trunc('week', paid_at) AS DATE) AS week, count(*) AS lines, count(refund_amount) AS refunded
  FROM lines WHERE paid_at IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
),
known AS (
  SELECT w.*, CAST(COALESCE(sum(e.lines), 0) AS BIGINT) AS earlier_lines, CAST(COALESCE(sum(e.refunded), 0) AS BIGINT) AS earlier_refunded
  FROM weeks w LEFT JOIN weeks e ON e.item_id = w.item_id AND e.week < w.week GROUP BY ALL
)
SELECT *, earlier_lines > 0 AND refunded >= 3 AND refunded * earlier_lines > 2 * earlier_refunded * lines AS alert FROM known"""

CONTACT_CONTEXT = f"""WITH {_orders_kept()},
asked AS (SELECT contact_id, sub_order_id, {_time('contacted_at')} AS contacted_at FROM service_contacts),
known AS (
  SELECT a.*, o.downloaded_at AS known_at, o.line_status, o.paid_at, o.shipped_at, o.closed_at
  FROM asked a LEFT JOIN o_typed o ON o.sub_order_id = a.sub_order_id AND o.downloaded_at <= a.contacted_at
  QUALIFY row_number() OVER (PARTITION BY a.contact_id ORDER BY o.order_id DESC NULLS LAST,
          o.downloaded_at DESC NULLS LAST, o.source_file DESC NULLS LAST, o.source_row DESC NULLS LAST) = 1
)
SELECT contact_id, sub_order_id, contacted_at, known_at, line_status, paid_at, shipped_at,
       CASE WHEN shipped_at IS NULL AND closed_at IS NULL
            THEN CAST(floor((epoch(contacted_at) - epoch(paid_at)) / 3600) AS BIGINT) END AS hours_waiting,
       (SELECT count(*) FROM asked e WHERE e.sub_order_id = known.sub_order_id AND e.contacted_at < known.contacted_at) AS earlier_contacts
FROM known"""


def _coarser(source: str, target: str, kept: int) -> str:
    """One round that drops the parts after the first ``kept`` ones from places of fewer than 20 orders."""
    parts = ("province", "city", "district")
    place = ", ".join(parts)
    columns = ", ".join(p if i < kept else f"CASE WHEN n >= 20 THEN {p} END AS {p}" for i, p in enumerate(parts))
    same = " AND ".join(f"x.{p} IS NOT DISTINCT FROM c.{p}" for p in parts)
    return f"""{target} AS (
  SELECT * EXCLUDE ({place}, n), {columns} FROM (
    SELECT x.*, c.n FROM {source} x JOIN (
      SELECT {place}, count(DISTINCT COALESCE('=' || order_id, '')) AS n FROM {source} GROUP BY ALL) c ON {same}))"""


ANONYMOUS_ORDER_EXTRACT = f"""WITH {_current_lines()},
{_coarser('lines', 'round1', 2)}, {_coarser('round1', 'round2', 1)}, {_coarser('round2', 'round3', 0)}
SELECT strftime(ordered_at, '%Y-%m') AS month, province, city, district, item_id, quantity, amount_payable,
       refund_amount IS NOT NULL AS refunded
FROM round3"""

ALL: dict[str, str] = {
    "ingest_orders": INGEST_ORDERS,
    "ingest_settlements": INGEST_SETTLEMENTS,
    "ingest_refunds": INGEST_REFUNDS,
    "net_affiliate": NET_AFFILIATE,
    "commission_after_refunds": COMMISSION_AFTER_REFUNDS,
    "standardize_places": STANDARDIZE_PLACES,
    "order_mart": ORDER_MART,
    "unmapped_coupons": UNMAPPED_COUPONS,
    "unmapped_places": UNMAPPED_PLACES,
    "unmapped_products": UNMAPPED_PRODUCTS,
    "promoter_roster": PROMOTER_ROSTER,
    "monthly_cash_flow": MONTHLY_CASH_FLOW,
    "sales_cube": SALES_CUBE,
    "refund_alerts": REFUND_ALERTS,
    "contact_context": CONTACT_CONTEXT,
    "anonymous_order_extract": ANONYMOUS_ORDER_EXTRACT,
}

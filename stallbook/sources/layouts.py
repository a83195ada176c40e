"""Field-to-header mappings for marketplace exports, warehouse exports and manual spreadsheets."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A type of export sheet and the input table it is loaded into.

    `headers` maps each field to its case-insensitive header aliases, in priority order. A sheet
    that is missing a `required` field is skipped.
    """

    name: str
    role: str
    table: str
    headers: dict[str, tuple[str, ...]]
    required: tuple[str, ...] = ()


# Amazon exports start with a preamble; the header is the first row containing one of these values.
AMAZON_HEADER_MARKERS = ("order id", "sku", "product sales")

AMAZON_FEED = Feed(
    "amazon",
    role="amazon",
    table="amazon_settlement",
    headers={
        "order_id": ("order_id", "amazon-order-id", "Amazon Order Id", "Order ID"),
        "date_time": (
            "purchase-date",
            "Purchase Date",
            "order_date",
            "Order Date",
            "date/time",
            "Date",
        ),
        "order_state": (
            "orderstate",
            "order state",
            "ship-state",
            "Ship State",
            "state",
        ),
        "sku": ("sku", "merchant-sku", "Merchant SKU"),
        "quantity": ("quantity-purchased", "Quantity", "qty"),
        "product_sales": ("product_sales", "product sales", "item-price", "Item Price"),
        "promotional_rebates": (
            "promotional_rebates",
            "promotional rebates",
            "promotion-ids amount",
        ),
        "shipping_credits": (
            "shipping_credits",
            "shipping credits",
            "shipping-price",
            "Shipping Price",
        ),
    },
)

TIKTOK_FEED = Feed(
    "tiktok",
    role="tiktok",
    table="tiktok_orders",
    headers={
        "order_id": ("order_id", "Order ID", "Order/adjustment ID", "订单号"),
        "created_time": (
            "Created Time",
            "Order Created Time",
            "order_date",
            "Order Date",
            "创建时间",
        ),
        "recipient_state": ("State", "Province", "Recipient State", "收件人省/州"),
        "seller_sku": (
            "Seller sku input by the seller in the product system.",
            "Seller SKU",
            "SKU Seller Input",
            "商家SKU",
        ),
        "quantity": ("Quantity", "SKU Quantity", "Qty", "数量"),
        "platform_discount": (
            "Total platform discount in this SKU ID.",
            "Total platform discount",
            "Platform Discount",
        ),
        "seller_discount": (
            "Total seller discount in this SKU ID.",
            "Total seller discount",
            "Seller Discount",
        ),
        "subtotal_after_discount": ("SKU Subtotal After Discount",),
        "shipping_after_discount": ("Shipping Fee After Discount",),
    },
)

TEMU_FEED = Feed(
    "temu_settlement",
    role="temu_settlement",
    table="temu_settlement",
    headers={
        "po_order_id": ("PO单号", "po_order_id", "order_id", "订单号"),
        "platform_sku": (
            "商品信息 * 销售件数 SKU货号",
            "SKU货号",
            "SKU ID",
            "商品信息 * 销售件数 SKU ID",
            "SKU",
            "平台SKU",
            "商品编码",
        ),
        "quantity": ("商品信息 * 销售件数 件数", "件数", "Quantity"),
        "sales_payout": ("销售回款", "sales_return"),
        "sales_reversal": ("销售冲回", "sales_reversal"),
        "shipping_payout": ("运费回款", "shipping_return"),
        "shipping_reversal": ("运费冲回", "shipping_reversal"),
    },
)

ORDER_INFO_FEED = Feed(
    "order_info",
    role="order_info",
    table="temu_order_info",
    headers={
        "po_order_id": ("订单号", "PO单号", "po_order_id"),
        "batch_numbers": (
            "批次订单号",
            "batch_order_id",
            "Batch Order No",
            "batch order number",
        ),
        "recipient_state": ("省份", "省/州", "state"),
        "created_time": ("订单创建时间", "order_date", "Order Date"),
    },
    required=("po_order_id", "batch_numbers"),
)

_WAREHOUSE_ORDER_HEADERS = ("谷仓订单号", "gucang_order_id", "GC Order No", "订单号")

WAREHOUSE_ORDERS_FEED = Feed(
    "warehouse_orders",
    role="warehouse",
    table="warehouse_orders",
    headers={
        "warehouse_order_id": _WAREHOUSE_ORDER_HEADERS,
        "order_reference_no": (
            "订单参考号",
            "order_reference_no",
            "Order Reference No",
        ),
    },
    required=("warehouse_order_id", "order_reference_no"),
)

WAREHOUSE_PRODUCTS_FEED = Feed(
    "warehouse_products",
    role="warehouse",
    table="warehouse_products",
    headers={
        "warehouse_order_id": _WAREHOUSE_ORDER_HEADERS,
        "erp_sku": ("商品编码", "erp_sku", "SKU"),
        "quantity": ("数量", "quantity", "Qty"),
    },
    required=("warehouse_order_id", "erp_sku"),
)

FEEDS = (
    AMAZON_FEED,
    TIKTOK_FEED,
    TEMU_FEED,
    ORDER_INFO_FEED,
    WAREHOUSE_ORDERS_FEED,
    WAREHOUSE_PRODUCTS_FEED,
)

# Product master: each field maps to the leftmost header matching its pattern (case-insensitive).
MASTER_HEADER_MARKERS = ("erp_sku",)
MASTER_HEADER_PATTERNS = {
    "erp_sku": "erp_sku|erp sku|商品编码",
    "master_sku": "master_sku|master sku",
    "product_family": "product_family|family",
    "category": "category",
    "flavor": "flavor|flavor_en|口味",
    "pack_size": "pack_size",
    "unit_size": "unit_size|规格",
    "case_pack": "case_pack|.*箱规.*",
    "item_status": "status|.*状态.*",
}

# Sales targets: case-sensitive header aliases for each field, in priority order.
TARGET_HEADERS = {
    "target_month": ("month",),
    "platform": ("platform", "channel"),
    "target_gmv": ("target_gmv", "target_usd", "target_rmb"),
}

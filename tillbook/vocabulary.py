"""String constants that must exactly match the seller portal's exports and the bookkeeper's report labels."""

# Values in the portal's exports that the business logic depends on.
CLOSED = "交易关闭"
SUCCEEDED = "交易成功"
REFUNDED = "退款成功"
NOT_SHIPPED = "未发货"
DEBIT = "扣款"
COLOUR_KEY = "颜色分类"

# Mapping of column name to export workbook header, for each feed.
EXPORT_HEADERS = {
    "orders": {
        "sub_trade_id": "子订单编号",
        "trade_id": "主订单编号",
        "goods_fee": "买家应付货款",
        "payment_id": "支付单号",
        "buyer_post_fee": "买家应付邮费",
        "total_fee": "总金额",
        "order_paid": "买家实际支付金额",
        "sub_paid": "子单实际支付金额",
        "order_status": "订单状态",
        "created_time": "订单创建时间",
        "paid_time": "订单付款时间",
        "quantity": "宝贝数量",
        "supplier_name": "供应商名称",
        "refund_fee": "退款金额",
        "sku_attrs": "颜色/尺码",
        "link_id": "商品编码",
        "express_no": "物流单号",
    },
    "refunds": {
        "sub_trade_id": "子订单编号",
        "shipping_status": "发货状态",
        "refund_status": "退款状态",
        "apply_time": "申请时间",
    },
    "manifest": {
        "trade_id": "订单编号",
        "express_no": "快递单号",
        "shipped_at": "发货时间",
    },
    "settlements": {
        "sub_trade_id": "交易子单",
        "settle_amount": "总结算金额",
        "bill_date": "账单日期",
    },
    "marketing": {
        "sub_trade_id": "子订单单号",
        "plan_id": "营销推广套餐ID",
        "plan_name": "营销推广套餐名称",
        "plan_fee": "推广费用",
        "bill_date": "账单日期",
    },
    "freight_insurance": {
        "sub_trade_id": "子订单号",
        "fee": "结算金额(元)",
        "category_name": "类目名称",
        "bill_date": "账单日期",
    },
    "site_promotion": {
        "sub_trade_id": "子订单号",
        "fee": "结算金额(元)",
        "promotion_rate": "佣金率",
        "bill_date": "账单日期",
    },
    "credit_buy": {
        "sub_trade_id": "子订单号",
        "fee": "结算金额(元)",
        "bill_date": "账单日期",
    },
    "ad_charges": {
        "bill_date": "账单日期",
        "payment_type": "付款类型",
        "amount": "金额",
    },
}

# Display title of each report, as shown to the bookkeeper.
REPORT_TITLES = {
    "detail": "详情",
    "payables_by_sku": "货款",
    "payables_by_factory": "厂家货款",
    "profit_by_sku": "利润",
    "gmv_refunds_by_sku": "GMV退款",
}

# Title, format string and amount fields for each one-line total.
TOTAL_LINES = {
    "payables": ("总货款", "总货款: %s", ("payables",)),
    "profit": ("总利润", "总利润: %s", ("profit",)),
    "sales": ("总GMV退款", "总GMV: %s, 总退款: %s", ("gmv", "refunds")),
    "advertising": (
        "广告充值",
        "广告充值，利润计算未包含这部分支出：%s",
        ("ad_charge",),
    ),
}
SHIPPED_TOTAL_LINE = "发货总货款: %s"

# Headers of the shipping view, in column order.
SHIPPING_VIEW_HEADERS = {
    "sub_trade_id": "子订单编号",
    "trade_id": "订单编号",
    "order_status": "订单状态",
    "quantity": "数量",
    "sku_name": "Sku名字",
    "link_id": "链接Id",
    "created_time": "订单创建时间",
    "express_no": "快递号",
    "shipping_status": "退款单发货状态",
    "refund_status": "退款状态",
    "fake_trade": "是否刷单",
    "fac_payment": "货款",
    "fac_name": "厂家名",
}

# Titles of the three shipping reconciliation output files.
SHIPPING_VIEW_TITLE = "详情-发货视角"
SHIPPED_TOTAL_TITLE = "详情-发货视角-汇总"
SHIPPED_PAYABLES_TITLE = "详情-发货视角-厂家货款"

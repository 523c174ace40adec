"""Registry of the reports that run against a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.reports import checkout, customers, dashboard, orders, products, sales
from tillhouse.silver.star import StoredStar

STAR_REPORTS = {
    report.__name__: report
    for report in (
        sales.revenue_by_channel,
        sales.monthly_revenue_trend,
        sales.monthly_revenue_and_units,
        sales.daily_revenue,
        sales.daily_revenue_by_channel,
        sales.last_days_by_channel,
        sales.active_customers_by_month,
        sales.top_customers_by_revenue,
        sales.sales_by_geography,
        customers.cohort_retention,
        orders.order_lookup,
        orders.tax_rate_at_order_date,
        products.top_products_by_revenue,
        products.category_revenue_by_month,
        products.sales_by_variant_attribute,
        checkout.cart_funnel_by_channel,
        checkout.abandoned_cart_value_by_month,
        checkout.cart_lines_by_status,
        checkout.cart_to_order_bridge,
        checkout.payment_status_by_method,
    )
}
DASHBOARD_REPORTS = {
    report.__name__: report
    for report in (
        dashboard.average_order_value_by_channel,
        dashboard.monthly_revenue_by_calendar,
        dashboard.cart_conversion_by_channel,
        dashboard.top_categories_by_revenue,
        dashboard.payment_success_rates,
        dashboard.customer_value_by_city,
    )
}
REPORT_NAMES = (*STAR_REPORTS, *DASHBOARD_REPORTS)


def run_report(star: StoredStar, name: str, **parameters: int) -> DataFrame:
    if name in DASHBOARD_REPORTS:
        return DASHBOARD_REPORTS[name](star.warehouse, **parameters)
    return STAR_REPORTS[name](star, **parameters)

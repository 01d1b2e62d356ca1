"""Expected output types for each query, in column order. Downstream consumers rely on these."""

RESULT_TYPES = {
    "append_new_sales": "bigint bigint bigint bigint decimal(10,2) double date",
    "audit_catalog_values": "string bigint string",
    "audit_customer_names": "bigint string string string",
    "audit_foreign_keys": "string string bigint bigint",
    "audit_max_length": "string string bigint int int",
    "audit_not_null": "string string bigint",
    "audit_primary_keys": "string bigint bigint",
    "audit_sale_values": "bigint string decimal(10,2) double date",
    "audit_summary": "string string bigint bigint boolean",
    "audit_unique_keys": "string bigint string bigint bigint",
    "avg_discounted_price_by_brand_year": "string int decimal(10,2)",
    "avg_discounted_price_by_month": "int int decimal(10,2)",
    "avg_price_by_brand_year": "string int decimal(10,2)",
    "avg_price_by_month": "int int decimal(10,2)",
    "brand_switching": "string string bigint bigint decimal(5,2)",
    "car_counts_by_customer": "bigint string string bigint",
    "cars_by_customer": "bigint string string bigint",
    "cars_by_customer_in_parts": "bigint string bigint string bigint",
    "customer_name_history": "string bigint string string timestamp_ntz timestamp_ntz bigint",
    "customer_purchase_summary": "bigint bigint bigint decimal(38,2) date date int",
    "customers_by_phone_prefix": "bigint",
    "discount_cost_by_brand_year": """string int bigint bigint decimal(38,2) decimal(38,2)
        decimal(38,2)""",
    "electric_share_by_year": "string int bigint bigint decimal(5,2) double",
    "export_flat_sales": "bigint string double decimal(10,2) date string string double string",
    "feed_attribute_conflicts": "string string string string string double string string bigint",
    "feed_avg_price_by_brand_year": "string int decimal(10,2)",
    "feed_cast_failures": "bigint string bigint string boolean",
    "feed_field_dependencies": "string string bigint bigint boolean",
    "feed_missing_value_profile": "string string bigint bigint bigint bigint bigint bigint int",
    "feed_reconciliation": "date bigint bigint bigint bigint bigint decimal(38,2) decimal(38,2)",
    "feed_row_outcomes": "bigint string bigint",
    "import_feed_files": "bigint string string double string string string string string",
    "link_customer_phones": "string string bigint",
    "list_price_range_by_origin": "string decimal(38,2) decimal(38,2)",
    "load_arrivals": "string bigint bigint",
    "load_brands": "bigint string string",
    "load_brands_known_origin": "bigint string string",
    "load_colors": "bigint string",
    "load_customers": "bigint string string string",
    "load_models": "bigint string bigint string double",
    "load_sales": """bigint bigint bigint bigint string string double string string decimal(10,2)
        double date""",
    "merge_catalog": "string bigint string string string string double",
    "merge_duplicate_customers": "bigint string bigint bigint bigint",
    "missing_consumption_pct": "decimal(5,2)",
    "mix_adjusted_price_index": "date bigint double",
    "monthly_brand_trend": """string date bigint decimal(10,2) decimal(10,2) decimal(10,2)
        decimal(38,2)""",
    "parse_feed": """bigint string string double string string decimal(10,2) double date string
        string string boolean""",
    "price_outliers": "bigint bigint int decimal(10,2) decimal(10,2)",
    "refresh_and_report": "int string int int decimal(38,2) decimal(38,2) string",
    "refresh_and_report_known_origin": "int string int int decimal(38,2) decimal(38,2) string",
    "refresh_changes": "string string string double string string decimal(10,2) double date",
    "refresh_guarded": "string string bigint",
    "refresh_warehouse": "string bigint bigint bigint boolean",
    "refresh_warehouse_known_origin": "string bigint bigint bigint boolean",
    "refresh_with_quarantine": """string string double string string decimal(10,2) double date
        string string string""",
    "repair_warehouse": "string bigint string bigint",
    "report_restatements": "date date bigint decimal(10,2) bigint decimal(10,2)",
    "resolve_sale_keys": "bigint bigint bigint bigint boolean",
    "revision_price_gap": "string int bigint boolean decimal(10,2) decimal(10,2) decimal(11,2)",
    "sales_rollup": "int string string string bigint bigint decimal(38,2) decimal(10,2)",
    "stream_avg_price_by_brand_year": "string int bigint decimal(10,2)",
    "stream_feed_health": "date bigint bigint bigint bigint bigint",
    "stream_phone_conflicts": "string string string bigint",
    "stream_upsert_staging": """bigint string string double string string string string string
        bigint timestamp_ntz""",
    "top_models_by_year": "int int bigint string string bigint string",
    "unused_dimension_rows": "string bigint",
    "upsert_customers": "bigint bigint string string string string",
    "upsert_staging": "bigint string string double string string string string string string",
    "write_sales_by_year": "int bigint decimal(38,2) date date",
}

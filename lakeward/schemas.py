"""Declared schemas of the bronze, silver and gold tables.

Schemas are fixed and never inferred. Every column is nullable: the extracts carry no
declared keys, and the cleaning steps decide what a missing value means.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` (simple types only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def _ddl(schema: StructType) -> str:
    names = {type(v): k for k, v in _TYPES.items()}
    return ", ".join(f"{f.name} {names[type(f.dataType)]}" for f in schema.fields)


# Columns of the CSV extracts, in file order (bronze adds _bronze_loaded_at).
CRM_CUST_INFO_CSV = columns(
    "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
)
CRM_PRD_INFO_CSV = columns(
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt DATE, prd_end_dt DATE"
)
CRM_SALES_DETAILS_CSV = columns(
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
    "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
)
ERP_CUST_AZ12_CSV = columns("cid STRING, bdate DATE, gen STRING")
ERP_LOC_A101_CSV = columns("cid STRING, cntry STRING")
ERP_PX_CAT_G1V2_CSV = columns("id STRING, cat STRING, subcat STRING, maintenance STRING")

CSV_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO_CSV,
    "crm_prd_info": CRM_PRD_INFO_CSV,
    "crm_sales_details": CRM_SALES_DETAILS_CSV,
    "erp_cust_az12": ERP_CUST_AZ12_CSV,
    "erp_loc_a101": ERP_LOC_A101_CSV,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2_CSV,
}

CRM_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details")
ERP_TABLES = ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
SOURCE_TABLES = CRM_TABLES + ERP_TABLES

BRONZE_LOAD_COLUMN = "_bronze_loaded_at"


def bronze_schema(table: str) -> StructType:
    """Bronze schema: the extract's columns plus the load stamp."""
    return columns(
        _ddl(CSV_SCHEMAS[table]) + f", {BRONZE_LOAD_COLUMN} TIMESTAMP_NTZ"
    )


SILVER_AUDIT = "_bronze_loaded_at TIMESTAMP_NTZ, _silver_loaded_at TIMESTAMP_NTZ, _source_system STRING"

SILVER_CUSTOMERS = columns(_ddl(CRM_CUST_INFO_CSV) + ", " + SILVER_AUDIT)
SILVER_PRODUCTS = columns(
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt DATE, prd_end_dt DATE, " + SILVER_AUDIT + ", cat_id STRING"
)
SILVER_SALES = columns(
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
    "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
    + SILVER_AUDIT
)
SILVER_DEMOGRAPHICS = columns("cid STRING, bdate DATE, gen STRING, " + SILVER_AUDIT)
SILVER_LOCATIONS = columns("cid STRING, cntry STRING, " + SILVER_AUDIT)
SILVER_CATEGORIES = columns(
    "id STRING, cat STRING, subcat STRING, maintenance STRING, " + SILVER_AUDIT
)

SILVER_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": SILVER_CUSTOMERS,
    "crm_prd_info": SILVER_PRODUCTS,
    "crm_sales_details": SILVER_SALES,
    "erp_cust_az12": SILVER_DEMOGRAPHICS,
    "erp_loc_a101": SILVER_LOCATIONS,
    "erp_px_cat_g1v2": SILVER_CATEGORIES,
}

DIM_CUSTOMERS = columns(
    "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
    "last_name STRING, country STRING, marital_status STRING, gender STRING, birth_date DATE, "
    "created_at DATE, _gold_processed_at TIMESTAMP, _source_systems STRING"
)
DIM_PRODUCTS = columns(
    "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
    "category_id STRING, category STRING, subcategory STRING, cost INT, product_line STRING, "
    "start_date DATE, maintenance STRING, _gold_processed_at TIMESTAMP, _source_system STRING"
)
FACT_SALES = columns(
    "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
    "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT, "
    "_gold_processed_at TIMESTAMP, _source_system STRING"
)

SCOREBOARD = columns("check_name STRING, failing_rows BIGINT, status STRING")
PROFILE_REPORT = columns("probe STRING, column_name STRING, value STRING, n BIGINT")

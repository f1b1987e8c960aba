"""Runnable jobs: each takes a SparkSession and the folder holding the six source tables.

Every job reads the bronze tables ``<folder>/<table>.parquet``, runs the library's
DataFrame steps and returns the result as a DataFrame. Jobs that write tables do so
through a :class:`~lakeward.sources.store.TableStore`; when none is given they use a fresh
store under the session's checkpoint root and return what they read back.

``FIXED_RUN`` pins the run time and the as-of day, so repeated runs over the same
extracts return identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.joins import lookup_key, not_in
from lakeward.operators.profiling import approx_key_health
from lakeward.operators.sketches import heavy_hitters
from lakeward.plans import customers_and_baskets as B
from lakeward.plans import demand as D
from lakeward.plans import gold as G
from lakeward.plans import layout as L
from lakeward.plans import loads as W
from lakeward.plans import profiles as P
from lakeward.plans import reports as R
from lakeward.plans import search as Q
from lakeward.plans import silver as S
from lakeward.plans import suites as V
from lakeward.plans import violations as X
from lakeward.schemas import CRM_TABLES
from lakeward.session import RunContext, materialize, scratch_path
from lakeward.sources.store import TableStore
from lakeward.sources.tables import read_source, read_sources

FIXED_RUN = RunContext(run_ts=dt.datetime(2025, 1, 7, 0, 0, 0), as_of=dt.date(2025, 1, 7))


def _ctx(ctx: RunContext | None) -> RunContext:
    return ctx if ctx is not None else FIXED_RUN


def new_store(spark: SparkSession) -> TableStore:
    """A fresh table store under the session's checkpoint root."""
    return TableStore(spark, scratch_path(spark, "warehouse"))


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else new_store(spark)


# -- silver --------------------------------------------------------------------------------

def _silver_job(table: str):
    def job(spark: SparkSession, folder: str, ctx: RunContext | None = None,
            store: TableStore | None = None) -> DataFrame:
        st = _store(spark, store)
        S.load_table(st, table, read_source(spark, folder, table), _ctx(ctx))
        return st.read("silver", table)
    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Clean {table} into its silver table, publish it and return the stored rows."
    return job


silver_customers = _silver_job("crm_cust_info")
silver_products = _silver_job("crm_prd_info")
silver_sales = _silver_job("crm_sales_details")
silver_demographics = _silver_job("erp_cust_az12")
silver_locations = _silver_job("erp_loc_a101")
silver_categories = _silver_job("erp_px_cat_g1v2")


def silver_layer(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                 store: TableStore | None = None) -> DataFrame:
    """Rebuild the six silver tables; one row per table with rows written and rejected."""
    audits = S.silver_layer(_store(spark, store), read_sources(spark, folder), _ctx(ctx))
    return S.audit_frame(spark, audits).select(
        "table_name", F.col("rows_inserted").alias("rows_written"), "rows_rejected")


def load_metrics(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                 store: TableStore | None = None) -> DataFrame:
    """Audit of the six silver loads: rows read, inserted, rejected, warning flag and duration.

    The audit is stored with the run next to the tables it describes.
    """
    st = _store(spark, store)
    audits = S.silver_layer(st, read_sources(spark, folder), _ctx(ctx))
    st.write("audit", "silver_load_metrics", S.audit_frame(spark, audits))
    return st.read("audit", "silver_load_metrics")


def rejected_keys(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine of customer and product rows dropped for missing or malformed keys."""
    st = _store(spark, store)
    q = S.rejected_keys(read_source(spark, folder, "crm_cust_info"), read_source(spark, folder, "crm_prd_info"))
    st.write("quarantine", "rejected_keys", q)
    return st.read("quarantine", "rejected_keys")


def superseded_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Older customer versions discarded by deduplication, with their rank within the id."""
    return S.superseded_customers(read_source(spark, folder, "crm_cust_info"))


#: Layer of gold tables that are built alone; readers of the published star never see them.
DRAFT = "draft"
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


# -- gold ----------------------------------------------------------------------------------

def silver_frames(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> dict[str, DataFrame]:
    """The six cleaned (unwritten) silver DataFrames."""
    return S.clean_all(read_sources(spark, folder), _ctx(ctx))


def star(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> dict[str, DataFrame]:
    """Silver frames plus the two dimensions and the fact, computed without publishing."""
    c = _ctx(ctx)
    silver = silver_frames(spark, folder, c)
    out = dict(silver)
    out.update(G.build_gold(silver, c))
    out["fact_sales"] = G.fact_sales(silver["crm_sales_details"], out["dim_products"], out["dim_customers"], c)
    return out


def dim_customers(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                  store: TableStore | None = None) -> DataFrame:
    """Build and write the customer dimension; return the stored rows.

    A table built alone is a draft: only ``gold_layer`` publishes, all three as one set.
    """
    c = _ctx(ctx)
    silver = silver_frames(spark, folder, c)
    st = _store(spark, store)
    st.write(DRAFT, "dim_customers",
             G.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], c))
    return st.read(DRAFT, "dim_customers")


def dim_products(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                 store: TableStore | None = None) -> DataFrame:
    """Build and write the product dimension; return the stored rows.

    A table built alone is a draft: only ``gold_layer`` publishes, all three as one set.
    """
    c = _ctx(ctx)
    silver = silver_frames(spark, folder, c)
    st = _store(spark, store)
    st.write(DRAFT, "dim_products", G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], c))
    return st.read(DRAFT, "dim_products")


def fact_sales(spark: SparkSession, folder: str, ctx: RunContext | None = None,
               store: TableStore | None = None) -> DataFrame:
    """Build and write the sales fact from freshly built dimensions; return the stored rows.

    A table built alone is a draft: only ``gold_layer`` publishes, all three as one set.
    """
    s = star(spark, folder, ctx)
    st = _store(spark, store)
    st.write(DRAFT, "fact_sales", s["fact_sales"])
    return st.read(DRAFT, "fact_sales")


def gold_layer(spark: SparkSession, folder: str, ctx: RunContext | None = None,
               store: TableStore | None = None) -> DataFrame:
    """Silver layer, then both dimensions and the fact, grain-checked and published as one set.

    Returns the published fact read back.
    """
    c = _ctx(ctx)
    st = _store(spark, store)
    _, silver = S.publish_silver(st, read_sources(spark, folder), c)
    return G.gold_layer(st, silver, c)["fact_sales"]


def enforce_grain(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Grain report of the three gold tables with the publish verdict."""
    s = star(spark, folder, ctx)
    return G.grain_report(s)


# -- star queries and reports -----------------------------------------------------------------

def published_star(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                   store: TableStore | None = None) -> dict[str, DataFrame]:
    """The star that ``store`` has published, or one built from the folder's tables without a store."""
    return star(spark, folder, ctx) if store is None else store.read_set("gold", GOLD_TABLES)


def stored_star(spark: SparkSession, folder: str, ctx: RunContext | None = None, store: TableStore | None = None) -> TableStore:
    """The given store, or a fresh one in which the star of the folder's tables is published."""
    if store is None:
        c, store = _ctx(ctx), new_store(spark)
        store.commit(G.stage_star(store, silver_frames(spark, folder, c), c)[0])
    return store


def _star_rows(spark: SparkSession, folder: str, ctx: RunContext | None = None,
               store: TableStore | None = None) -> DataFrame:
    s = published_star(spark, folder, ctx, store)
    return R.star_join(s["fact_sales"], s["dim_products"], s["dim_customers"])


def star_join(spark: SparkSession, folder: str, ctx: RunContext | None = None,
              store: TableStore | None = None) -> DataFrame:
    """Every fact row with its product and customer attributes."""
    return _star_rows(spark, folder, ctx, store)


def sales_date_range(
    spark: SparkSession, folder: str, ctx: RunContext | None = None,
    date_column: str = "order_date", lo: dt.date = dt.date(2023, 1, 1), hi: dt.date = dt.date(2023, 3, 31),
    store: TableStore | None = None,
) -> DataFrame:
    """Rows of the published fact in an inclusive date range; only the months it needs are read."""
    s = stored_star(spark, folder, ctx, store).read_set("gold", GOLD_TABLES, with_layout=True)
    return R.sales_in_range(s["fact_sales"], date_column, lo, hi)


def sales_search(
    spark: SparkSession, folder: str, ctx: RunContext | None = None,
    searches: tuple[tuple[str, object], ...] = (("customer_id", 1000000), ("product_number", "DF00-00003"), ("country", "Brazil")),
    store: TableStore | None = None,
) -> DataFrame:
    """All sales of a customer, a product or a group of either, from a small part of the published fact."""
    return Q.sales_search(stored_star(spark, folder, ctx, store).read_set("gold", GOLD_TABLES, with_layout=True), searches)


def category_drilldown(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Sales totals by category, subcategory and product line with subtotals and a grand total."""
    s = published_star(spark, folder, ctx, store)
    return R.category_drilldown(s["fact_sales"], s["dim_products"])


def customer_slice(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                   gender: str = "Female", marital_status: str = "Married",
                   store: TableStore | None = None) -> DataFrame:
    """Sales by country for one gender and marital status."""
    s = published_star(spark, folder, ctx, store)
    return R.customer_slice(s["fact_sales"], s["dim_customers"], gender, marital_status)


def revenue_by_category_country(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                                store: TableStore | None = None) -> DataFrame:
    """Revenue by product category and customer country across the whole star."""
    return R.revenue_by_category_country(_star_rows(spark, folder, ctx, store))


def monthly_sales_trend(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Monthly lines, orders, customers, sales and year-to-date sales."""
    return R.monthly_sales_trend(star(spark, folder, ctx)["fact_sales"])


def top_customers(spark: SparkSession, folder: str, ctx: RunContext | None = None, k: int = 100) -> DataFrame:
    """Customers with the largest total sales, ties at the cut kept."""
    s = star(spark, folder, ctx)
    return R.top_customers(s["fact_sales"], s["dim_customers"], k)


def top_products_per_category(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                              k: int = 5) -> DataFrame:
    """Best-selling products within each category, ties at the cut kept."""
    s = star(spark, folder, ctx)
    return R.top_products_per_category(s["fact_sales"], s["dim_products"], k)


def product_line_margin(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Revenue, cost of goods and margin per product line and order month."""
    s = star(spark, folder, ctx)
    return R.product_line_margin(s["fact_sales"], s["dim_products"])


def customer_cohorts(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Customers by month of first order, with how many order again in each later month."""
    return R.customer_cohorts(star(spark, folder, ctx)["fact_sales"])


def shipping_lag_by_month(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Shipping delay statistics per order month."""
    return R.shipping_lag_by_month(star(spark, folder, ctx)["fact_sales"])


def category_product_list(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Sorted, comma-joined current product numbers per subcategory."""
    return R.category_product_list(star(spark, folder, ctx)["dim_products"])


def customer_order_summary(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Per-customer order history summary from the star schema."""
    s = star(spark, folder, ctx)
    return R.customer_order_summary(s["fact_sales"], s["dim_customers"])


def sales_reconciliation(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Rows, orders and amount totals of sales at bronze, silver and gold."""
    s = star(spark, folder, ctx)
    return R.sales_reconciliation(read_source(spark, folder, "crm_sales_details"), s["crm_sales_details"],
                                  s["fact_sales"])


def unresolved_sales(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Fact lines whose product or customer did not resolve, with raw keys and reasons.

    The fact is built with the line's raw keys carried along, which pairs every fact row
    with its own silver line without a join back.
    """
    c = _ctx(ctx)
    s = star(spark, folder, c)
    sales = s["crm_sales_details"].withColumn("_raw_prd", F.col("sls_prd_key")).withColumn(
        "_raw_cust", F.col("sls_cust_id"))
    keyed = lookup_key(sales, "sls_prd_key", s["dim_products"], "product_number", "product_key")
    keyed = lookup_key(keyed, "sls_cust_id", s["dim_customers"], "customer_id", "customer_key")
    rows = keyed.select(
        F.col("sls_ord_num").alias("order_number"), F.col("_raw_prd").alias("sls_prd_key"),
        F.col("_raw_cust").alias("sls_cust_id"), "product_key", "customer_key",
        F.col("sls_sales").alias("sales_amount"),
    )
    return R.unresolved_sales(rows)


def customer_enrichment_coverage(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """How ERP demographics and locations attach to CRM customers."""
    s = silver_frames(spark, folder, ctx)
    cust = s["crm_cust_info"]
    return R.enrichment_coverage(cust, s["erp_cust_az12"], "demographics").unionByName(
        R.enrichment_coverage(cust, s["erp_loc_a101"], "locations"))


def customer_match_recovery(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """For every ERP id without a CRM customer, the customer that it most likely means."""
    c = _ctx(ctx)
    sources = {"demographics": "erp_cust_az12", "locations": "erp_loc_a101"}
    cust = S.clean_customers(read_source(spark, folder, "crm_cust_info"), c)
    found = [B.match_recovery(cust, S.SILVER_BUILDERS[t](read_source(spark, folder, t), c), name)
             for name, t in sources.items()]
    return found[0].unionByName(found[1])


def demand_forecast(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                    start: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Units of each product that will be ordered in each of the three months from ``start`` on."""
    return D.demand_forecast(S.clean_sales(read_source(spark, folder, "crm_sales_details"), _ctx(ctx)), start)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy in the same order, and how much more often than chance."""
    return B.products_bought_together(read_source(spark, folder, "crm_sales_details"))


def customer_segments(store: TableStore, ctx: RunContext | None = None) -> DataFrame:
    """Buying customers of the published star scored on recency, frequency and value."""
    s = store.read_set("gold", GOLD_TABLES)
    return B.customer_segments(s["fact_sales"], s["dim_customers"], _ctx(ctx).as_of_date())


def gender_source_breakdown(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Where each customer dimension row's gender came from."""
    s = silver_frames(spark, folder, ctx)
    return R.gender_source_breakdown(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def sales_point_in_time(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Each sales line attributed to the product version valid on its order date."""
    s = silver_frames(spark, folder, ctx)
    return R.sales_point_in_time(s["crm_sales_details"], s["crm_prd_info"])


def repair_impact(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Per order month, how many amounts and prices the silver repairs changed.

    The silver cleaning runs on the raw rows with the raw measures carried along, so each
    line is compared with its own cleaned version without a join.
    """
    raw = read_source(spark, folder, "crm_sales_details").select(
        "*", F.col("sls_sales").alias("_raw_sales"), F.col("sls_price").alias("_raw_price"))
    cleaned = S.clean_sales(raw, _ctx(ctx), carry=["_raw_sales", "_raw_price"])
    return R.repair_impact(cleaned)


def customers_without_sales(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Cleaned customers who appear on no sales line."""
    c = _ctx(ctx)
    cust = S.clean_customers(read_source(spark, folder, "crm_cust_info"), c)
    return R.customers_without_sales(cust, read_source(spark, folder, "crm_sales_details"))


def repeat_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly load, sales lines delivered again after an earlier load carried them."""
    return R.repeat_deliveries(read_source(spark, folder, "crm_sales_details"))


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly loads that are missing, cut short, doubled or full of NULLs, measured against those before."""
    return W.load_anomalies(read_sources(spark, folder, CRM_TABLES + ("erp_cust_az12", "erp_loc_a101")))


def late_sales_audit(spark: SparkSession, folder: str, late_days: int = 14) -> DataFrame:
    """Per weekly load, lines arriving more than ``late_days`` after their order date."""
    return R.late_sales_audit(read_source(spark, folder, "crm_sales_details"), late_days)


# -- profiles --------------------------------------------------------------------------------

def profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the raw customer extract."""
    return P.profile_customers(read_source(spark, folder, "crm_cust_info"))


def profile_products(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the raw product extract against categories and sales."""
    b = read_sources(spark, folder, ("crm_prd_info", "erp_px_cat_g1v2", "crm_sales_details"))
    return P.profile_products(b["crm_prd_info"], b["erp_px_cat_g1v2"], b["crm_sales_details"])


def profile_sales(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Profile of the raw sales extract against cleaned products and customers."""
    c = _ctx(ctx)
    b = read_sources(spark, folder, ("crm_sales_details", "crm_prd_info", "crm_cust_info"))
    return P.profile_sales(b["crm_sales_details"], S.clean_products(b["crm_prd_info"], c),
                           S.clean_customers(b["crm_cust_info"], c))


def profile_demographics(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Profile of the raw demographics extract."""
    c = _ctx(ctx)
    b = read_sources(spark, folder, ("erp_cust_az12", "crm_cust_info"))
    return P.profile_demographics(b["erp_cust_az12"], S.clean_customers(b["crm_cust_info"], c), c.as_of_date())


def profile_locations(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Profile of the raw locations extract."""
    c = _ctx(ctx)
    b = read_sources(spark, folder, ("erp_loc_a101", "crm_cust_info"))
    return P.profile_locations(b["erp_loc_a101"], S.clean_customers(b["crm_cust_info"], c))


def profile_categories(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Profile of the raw categories extract."""
    c = _ctx(ctx)
    b = read_sources(spark, folder, ("erp_px_cat_g1v2", "crm_prd_info"))
    return P.profile_categories(b["erp_px_cat_g1v2"], S.clean_products(b["crm_prd_info"], c))


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Key health of every extract's identifying column."""
    return P.key_profile(read_sources(spark, folder))


def approx_key_profile(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Key health with a HyperLogLog distinct estimate, for tables too large to count exactly."""
    b = read_sources(spark, folder)
    parts = [
        approx_key_health(b[t], c, rsd).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*")
        for t, c in P.KEY_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated customer and product ids with their row counts."""
    return P.duplicate_keys(read_sources(spark, folder, ("crm_cust_info", "crm_prd_info")))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed code values per column with counts and frequency ranks."""
    return P.value_frequencies(read_sources(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw domain of each code column."""
    return P.distinct_values(read_sources(spark, folder))


def whitespace_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Outer spaces in every text column of every extract."""
    return P.whitespace_audit(read_sources(spark, folder))


def int_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Integer dates that are not eight digits long, per column, with counts."""
    return P.int_date_audit(read_source(spark, folder, "crm_sales_details"))


def products_without_category(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Cleaned products whose category id is not among the categories (NOT IN rules)."""
    b = read_sources(spark, folder, ("crm_prd_info", "erp_px_cat_g1v2"))
    return not_in(S.clean_products(b["crm_prd_info"], _ctx(ctx)), "cat_id", b["erp_px_cat_g1v2"], "id")


def orphan_rows(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Raw sales lines whose product number is not among cleaned products (NOT IN rules)."""
    c = _ctx(ctx)
    b = read_sources(spark, folder, ("crm_sales_details", "crm_prd_info"))
    return P.orphan_rows(b["crm_sales_details"], S.clean_products(b["crm_prd_info"], c))


# -- suites ------------------------------------------------------------------------------------

def _stored_scoreboard(spark: SparkSession, name: str, board: DataFrame, store: TableStore | None) -> DataFrame:
    st = _store(spark, store)
    st.write("checks", name, board)
    return st.read("checks", name)


def suite_customers(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of the cleaned customer table, stored with the run."""
    s = silver_frames(spark, folder, ctx)
    return _stored_scoreboard(spark, "suite_customers", V.suite_customers(s["crm_cust_info"]), store)


def suite_products(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of the cleaned product table, stored with the run."""
    s = silver_frames(spark, folder, ctx)
    return _stored_scoreboard(spark, "suite_products",
                              V.suite_products(s["crm_prd_info"], s["crm_sales_details"]), store)


def suite_sales(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of cleaned sales, stored with the run."""
    c = _ctx(ctx)
    s = silver_frames(spark, folder, c)
    board = V.suite_sales(s["crm_sales_details"], s["crm_prd_info"], s["crm_cust_info"], c.as_of_date())
    return _stored_scoreboard(spark, "suite_sales", board, store)


def suite_demographics(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of cleaned demographics, stored with the run."""
    c = _ctx(ctx)
    s = silver_frames(spark, folder, c)
    board = V.suite_demographics(s["erp_cust_az12"], s["crm_cust_info"], c.as_of_date())
    return _stored_scoreboard(spark, "suite_demographics", board, store)


def suite_locations(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of cleaned locations, stored with the run."""
    s = silver_frames(spark, folder, ctx)
    return _stored_scoreboard(spark, "suite_locations", V.suite_locations(s["erp_loc_a101"], s["crm_cust_info"]), store)


def suite_categories(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of categories, stored with the run."""
    s = silver_frames(spark, folder, ctx)
    return _stored_scoreboard(spark, "suite_categories", V.suite_categories(s["erp_px_cat_g1v2"]), store)


def suite_gold(spark, folder, ctx=None, store=None) -> DataFrame:
    """Scoreboard of the star schema, stored with the run."""
    c = _ctx(ctx)
    _, s = G.stage_star(_store(spark, store), silver_frames(spark, folder, c), c)  # stored once, read by every check
    board = V.suite_gold(s["fact_sales"], s["dim_products"], s["dim_customers"])
    return _stored_scoreboard(spark, "suite_gold", board, store)


def check_violations(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """The rows behind every failed check; with a store, of the tables that it has published.

    The failing rows are stored with all their columns, one table per suite and checked table.
    """
    c = _ctx(ctx)
    st = _store(spark, store)
    if store is None:
        silver = {t: materialize(df, t) for t, df in silver_frames(spark, folder, c).items()}
        _, gold = G.stage_star(st, silver, c)
    else:
        silver = {t: st.read("silver", t) for t in S.SILVER_BUILDERS}
        gold = st.read_set("gold", GOLD_TABLES)
    return X.store_violations(st, X.violations({**silver, **gold}, c.as_of_date()))


# -- approximate statistics ------------------------------------------------------------------

def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter product numbers and customer ids of the sales extract."""
    sales = read_source(spark, folder, "crm_sales_details")
    return heavy_hitters(sales, ["sls_prd_key", "sls_cust_id"], support=0.01)


def approx_sales_quantiles(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 of cleaned line amounts per order year."""
    c = _ctx(ctx)
    sales = S.clean_sales(read_source(spark, folder, "crm_sales_details"), c)
    pct = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], 10000)
    return sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count("sls_sales").alias("lines"), pct.alias("_q")
    ).select(
        "order_year", "lines",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_monthly_customers(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and orders per order month (HyperLogLog)."""
    c = _ctx(ctx)
    sales = S.clean_sales(read_source(spark, folder, "crm_sales_details"), c)
    return sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.trunc("sls_order_dt", "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("estimated_customers"),
        F.approx_count_distinct("sls_ord_num", rsd).cast("double").alias("estimated_orders"),
    )


# -- layouts ---------------------------------------------------------------------------------

def silver_join_layout(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Customer-side silver tables stored bucketed by join key; the dimension built from them."""
    c = _ctx(ctx)
    return L.silver_join_layout(_store(spark, store), silver_frames(spark, folder, c), c)


def fact_month_layout(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                      store: TableStore | None = None) -> DataFrame:
    """A copy of the fact by order month, of the star that ``store`` has published if one is given.

    One row per stored partition.
    """
    fact = published_star(spark, folder, ctx, store)["fact_sales"]
    if store is None:
        fact = materialize(fact, "fact")
    return L.month_partitions(L.write_fact_by_month(_store(spark, store), fact, layer=DRAFT))

"""Reference SQL for the batch jobs, for checking them against a second
engine (DuckDB) over the same input tables.

Each constant states, as plain SQL over the raw tables (``order_feed``,
``order_updates``), what one job returns: the staging rules, the full build
of the marts and the reports defined on them. The SQL is deliberately the
direct reading of each rule, with none of the jobs' physical choices
(per-key aggregation instead of window ranking, computed lookups,
pre-aggregated joins), so agreement checks those choices too.
"""

from __future__ import annotations

from cargoline.functions.cleanse import NO_DESCRIPTION, ORDER_COUNTRY_REPAIRS
from cargoline.functions.keys import NULL_PART


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sk(*cols: str) -> str:
    parts = ", ".join(f"coalesce(cast({c} as varchar), {_q(NULL_PART)})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _sk_if(cols: list[str], required: list[str] | None = None) -> str:
    need = cols if required is None else required
    cond = " and ".join(f"{c} is not null" for c in need)
    return f"case when {cond} then {_sk(*cols)} end"


def _money(c: str, scale: int = 2) -> str:
    return f"coalesce(cast(cast({c} as varchar) as decimal(18,{scale})), 0)"


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


_COUNTRY_CASE = (
    "case " + _t("Order_Country") + " "
    + " ".join(f"when {_q(k)} then {_q(v)}" for k, v in ORDER_COUNTRY_REPAIRS.items())
    + " else " + _t("Order_Country") + " end"
)


def _staging_select(source: str, lenient: bool = False) -> str:
    def ts(c: str) -> str:
        if lenient:
            return (
                f"cast(coalesce(try_strptime({c}, '%m/%d/%Y %H:%M:%S'), try_strptime({c}, '%m/%d/%Y %H:%M'), "
                f"try_strptime({c}, '%m/%d/%Y')) as date)"
            )
        return f"cast(strptime({c}, '%m/%d/%Y %H:%M') as date)"

    def d(c: str) -> str:
        if lenient:
            return ts(c)
        return f"cast(strptime({c}, '%m/%d/%Y') as date)"

    state_bad = "regexp_full_match(Customer_State, '[0-9]+')"
    if lenient:
        state_bad += " or Customer_State = ''"
    return f"""select
  Type as order_type,
  Days_for_shipping_real as days_for_shipping_real,
  Days_for_shipment_scheduled as days_for_shipment_scheduled,
  {_money('Benefit_per_order')} as benefit_per_order,
  {_money('Sales_per_customer')} as sales_per_customer,
  Delivery_Status as delivery_status,
  Late_delivery_risk as late_delivery_risk,
  {_t('Category_Name')} as category_name,
  {_t('Customer_City')} as customer_city,
  case when upper({_t('Customer_Country')}) = 'EE. UU.' then 'United States' else {_t('Customer_Country')} end as customer_country,
  Customer_Email as customer_email,
  {_t('Customer_Fname')} as customer_fname,
  {_t('Customer_Lname')} as customer_lname,
  Customer_Password as customer_password,
  {_t('Customer_Segment')} as customer_segment,
  case when {state_bad} then null else {_t('Customer_State')} end as customer_state,
  {_t('Customer_Street')} as customer_street,
  Customer_Zipcode as customer_zipcode,
  {_t('Department_Name')} as department_name,
  Latitude as latitude,
  Longitude as longitude,
  {_t('Market')} as market,
  replace(replace({_t('Order_City')}, 'ï؟½', 'ã'), '?', '@') as order_city,
  {_COUNTRY_CASE} as order_country,
  {ts('Order_Date')} as order_date,
  Order_Id as order_id,
  {_money('Order_Item_Discount')} as order_item_discount,
  {_money('Order_Item_Discount_Rate', 4)} as order_item_discount_rate,
  Order_Item_Id as order_item_id,
  {_money('Order_Item_Product_Price')} as order_item_product_price,
  {_money('Order_Item_Profit_Ratio', 4)} as order_item_profit_ratio,
  Order_Item_Quantity as order_item_quantity,
  {_money('Sales')} as sales,
  {_money('Order_Item_Total')} as order_item_total,
  {_money('Order_Profit_Per_Order')} as order_profit_per_order,
  {_t('Order_Region')} as order_region,
  replace(replace({_t('Order_State')}, 'ï؟½', 'ã'), '?', '@') as order_state,
  {_t('Order_Status')} as order_status,
  Order_Zipcode as order_zipcode,
  coalesce({_t('Product_Description')}, {_q(NO_DESCRIPTION)}) as product_description,
  {_t('Product_Image')} as product_image,
  {_t('Product_Name')} as product_name,
  {_money('Product_Price')} as product_price,
  Product_Status as product_status,
  {ts('Shipping_Date')} as shipping_date,
  {_t('Shipping_Mode')} as shipping_mode,
  {d('Movement_Date')} as movement_date,
  Quantity_Moved as quantity_moved,
  {_money('Unit_Cost_At_Movement')} as unit_cost_at_movement,
  Stock_On_Hand_After_Movement as stock_on_hand_after_movement,
  {_t('Movement_Type_Name')} as movement_type_name,
  {_t('Movement_Direction')} as movement_direction,
  {_t('Warehouse_Name')} as warehouse_name,
  {_t('Warehouse_Type')} as warehouse_type,
  {_t('Warehouse_City')} as warehouse_city,
  {_t('Warehouse_Country')} as warehouse_country,
  Warehouse_Capacity as warehouse_capacity
from {source}"""


_CUST = ["customer_fname", "customer_lname", "customer_segment", "customer_street", "customer_country"]
_CADDR = ["customer_street", "customer_state", "customer_zipcode", "customer_country", "customer_city"]
_OGEO = ["order_city", "order_state", "order_country", "order_region", "order_zipcode"]
_PROD = ["product_name", "product_description", "product_image", "product_status"]
_DIM_ORDER_REST = (
    ["order_item_id"] + _CUST + _OGEO
    + ["shipping_mode", "delivery_status", "order_status", "order_type", "order_date", "shipping_date"]
)


def _rest_order(cols: list[str]) -> str:
    return ", ".join(f"{c} nulls first" for c in cols)


def _marts_ctes(stg_sql: str) -> str:
    """CTEs ``stg`` and the 17 marts of a full build."""
    return f"""with stg as ({stg_sql}),
dim_category as (select {_sk('category_name')} as category_key, category_name from (select distinct category_name from stg)),
dim_department as (select {_sk('department_name')} as department_key, department_name from (select distinct department_name from stg)),
dim_shipping_mode as (select {_sk('shipping_mode')} as shipping_mode_key, shipping_mode from (select distinct shipping_mode from stg)),
dim_delivery_status as (select {_sk('delivery_status')} as delivery_status_key, delivery_status from (select distinct delivery_status from stg)),
dim_order_status as (select {_sk('order_status')} as order_status_key, order_status from (select distinct order_status from stg)),
dim_payment as (select {_sk('type')} as payment_key, type from (select distinct order_type as type from stg)),
dim_movement_type as (select {_sk('movement_type_name', 'movement_direction')} as movement_type_key, movement_type_name, movement_direction
  from (select distinct movement_type_name, movement_direction from stg)),
dim_warehouse as (select {_sk('warehouse_name', 'warehouse_city', 'warehouse_country')} as warehouse_key,
  warehouse_name, warehouse_type, warehouse_city, warehouse_country, warehouse_capacity
  from (select distinct warehouse_name, warehouse_type, warehouse_city, warehouse_country, warehouse_capacity from stg)),
dim_customer_geography as (select {_sk(*_CADDR)} as customer_geography_key, {', '.join(_CADDR)}
  from (select distinct {', '.join(_CADDR)} from stg)),
dim_customer as (select {_sk(*_CUST)} as customer_key, {_sk_if(_CADDR)} as customer_geography_key,
  customer_fname, customer_lname, customer_street, customer_country, customer_email, customer_password, customer_segment
  from (select *, row_number() over (partition by {', '.join(_CUST)} order by customer_state nulls last,
    customer_zipcode nulls last, customer_city nulls last, customer_email nulls last, customer_password nulls last) as rn from stg)
  where rn = 1),
dim_order_geography as (select {_sk(*_OGEO)} as order_geography_key, {', '.join(_OGEO)}, market, latitude, longitude
  from (select *, row_number() over (partition by {', '.join(_OGEO)} order by market nulls last, latitude nulls last,
    longitude nulls last) as rn from stg) where rn = 1),
dim_product as (select {_sk(*_PROD)} as product_key, {', '.join(_PROD)},
  case when category_name is not null then {_sk('category_name')} end as category_key,
  case when department_name is not null then {_sk('department_name')} end as department_key
  from (select distinct {', '.join(_PROD)}, category_name, department_name from stg)),
first_line as (select * from (select *, row_number() over (partition by order_id order by order_item_id nulls last,
  {_rest_order(_DIM_ORDER_REST)}) as rn from stg) where rn = 1),
dim_date_bounds as (select min(least(year(order_date), year(shipping_date), year(movement_date))) as y0,
  max(greatest(year(order_date), year(shipping_date), year(movement_date))) as y1 from stg),
dim_date_days as (select cast(unnest(generate_series(make_date(y0 - 5, 1, 1), make_date(y1 + 5, 12, 31), interval 1 day)) as date) as full_date
  from dim_date_bounds where y0 is not null),
dim_date as (select cast(strftime(full_date, '%Y%m%d') as integer) as date_key, full_date,
  cast(day(full_date) as integer) as day, cast(month(full_date) as integer) as month, cast(quarter(full_date) as integer) as quarter,
  cast(year(full_date) as integer) as year, strftime(full_date, '%a') as day_name, strftime(full_date, '%b') as month_name from dim_date_days),
dim_order as (select o.order_key, o.order_id, c.customer_key, g.order_geography_key, sm.shipping_mode_key, ds.delivery_status_key,
  os.order_status_key, od.date_key as order_date_key, sd.date_key as shipping_date_key, p.payment_key
  from (select {_sk('order_id')} as order_key, * from first_line) o
  left join dim_customer c on o.customer_fname = c.customer_fname and o.customer_lname = c.customer_lname
    and o.customer_segment = c.customer_segment and o.customer_street = c.customer_street and o.customer_country = c.customer_country
  left join dim_order_geography g on o.order_city = g.order_city and o.order_state = g.order_state
    and o.order_country = g.order_country and o.order_region = g.order_region and o.order_zipcode is not distinct from g.order_zipcode
  left join dim_shipping_mode sm on o.shipping_mode = sm.shipping_mode
  left join dim_delivery_status ds on o.delivery_status = ds.delivery_status
  left join dim_order_status os on o.order_status = os.order_status
  left join dim_date od on o.order_date = od.full_date
  left join dim_date sd on o.shipping_date = sd.full_date
  left join dim_payment p on o.order_type = p.type),
fact_order_item as (select {_sk('s.order_item_id')} as order_item_key, s.order_item_id,
  case when s.order_id is not null then {_sk('s.order_id')} end as order_key, p.product_key,
  s.product_price, s.sales, s.sales_per_customer, s.order_item_quantity, s.order_item_product_price, s.order_item_discount,
  s.order_item_discount_rate, s.order_item_total, s.order_item_profit_ratio, s.order_profit_per_order, s.benefit_per_order
  from stg s left join dim_product p on s.product_name = p.product_name and s.product_description = p.product_description
    and s.product_image = p.product_image and s.product_status = p.product_status),
fact_shipping_performance as (select {_sk('order_id')} as shipping_performance_key,
  case when order_id is not null then {_sk('order_id')} end as order_key,
  days_for_shipping_real, days_for_shipment_scheduled, days_for_shipment_scheduled - days_for_shipping_real as delay_between_real_scheduled,
  late_delivery_risk from (select *, row_number() over (partition by order_id order by order_item_id nulls last,
  order_item_id nulls first, days_for_shipping_real nulls first, days_for_shipment_scheduled nulls first, late_delivery_risk nulls first) as rn
  from stg) where rn = 1),
fact_inventory_movement as (select {_sk('s.order_item_id', 's.movement_date', 's.warehouse_name')} as inventory_movement_key,
  f.order_item_key, p.product_key, w.warehouse_key, d.date_key as movement_date_key, m.movement_type_key,
  s.quantity_moved, s.unit_cost_at_movement, s.stock_on_hand_after_movement
  from stg s
  left join fact_order_item f on s.order_item_id = f.order_item_id
  left join dim_product p on s.product_name = p.product_name and s.product_description = p.product_description
    and s.product_image = p.product_image and s.product_status = p.product_status
  left join dim_warehouse w on s.warehouse_name = w.warehouse_name and s.warehouse_city = w.warehouse_city
    and s.warehouse_country = w.warehouse_country
  left join dim_date d on s.movement_date = d.full_date
  left join dim_movement_type m on s.movement_type_name = m.movement_type_name and s.movement_direction = m.movement_direction),
star_view as (select f.order_item_key, f.order_item_id, f.order_key, o.order_id, od.full_date as order_date, o.customer_key,
  c.customer_segment, c.customer_country, g.market, g.order_region, g.order_country, f.product_key, p.product_name,
  cat.category_name, dep.department_name, sm.shipping_mode, os.order_status, ds.delivery_status, pay.type as payment_type,
  f.sales, f.order_item_total, f.order_item_discount, f.order_item_discount_rate, f.order_profit_per_order, f.order_item_quantity,
  sp.days_for_shipping_real, sp.days_for_shipment_scheduled, sp.delay_between_real_scheduled, sp.late_delivery_risk
  from fact_order_item f
  left join dim_order o on f.order_key = o.order_key
  left join dim_date od on o.order_date_key = od.date_key
  left join dim_customer c on o.customer_key = c.customer_key
  left join dim_order_geography g on o.order_geography_key = g.order_geography_key
  left join dim_shipping_mode sm on o.shipping_mode_key = sm.shipping_mode_key
  left join dim_order_status os on o.order_status_key = os.order_status_key
  left join dim_delivery_status ds on o.delivery_status_key = ds.delivery_status_key
  left join dim_payment pay on o.payment_key = pay.payment_key
  left join dim_product p on f.product_key = p.product_key
  left join dim_category cat on p.category_key = cat.category_key
  left join dim_department dep on p.department_key = dep.department_key
  left join fact_shipping_performance sp on f.order_key = sp.order_key),
ship_orders as (select sp.*, g.market, g.order_region, sm.shipping_mode
  from fact_shipping_performance sp
  left join dim_order o on sp.order_key = o.order_key
  left join dim_order_geography g on o.order_geography_key = g.order_geography_key
  left join dim_shipping_mode sm on o.shipping_mode_key = sm.shipping_mode_key)
"""


_FEED_MARTS = _marts_ctes(_staging_select("order_feed"))

STAGING_BUILD_SQL = _staging_select("order_feed")

STAGING_BUILD_LENIENT_SQL = _staging_select("order_feed", lenient=True)

HIGH_WATER_MARK_INCREMENT_SQL = f"""with t as ({_staging_select('order_feed')}), u as ({_staging_select('order_updates')})
select * from u where (select max(order_date) from t) is null or order_date > (select max(order_date) from t)"""


def _mart_sql(name: str) -> str:
    return _FEED_MARTS + f"select * from {name}"


DIM_CATEGORY_SQL = _mart_sql("dim_category")
DIM_DEPARTMENT_SQL = _mart_sql("dim_department")
DIM_SHIPPING_MODE_SQL = _mart_sql("dim_shipping_mode")
DIM_DELIVERY_STATUS_SQL = _mart_sql("dim_delivery_status")
DIM_ORDER_STATUS_SQL = _mart_sql("dim_order_status")
DIM_PAYMENT_SQL = _mart_sql("dim_payment")
DIM_MOVEMENT_TYPE_SQL = _mart_sql("dim_movement_type")
DIM_WAREHOUSE_SQL = _mart_sql("dim_warehouse")
DIM_CUSTOMER_GEOGRAPHY_SQL = _mart_sql("dim_customer_geography")
DIM_CUSTOMER_SQL = _mart_sql("dim_customer")
DIM_ORDER_GEOGRAPHY_SQL = _mart_sql("dim_order_geography")
DIM_PRODUCT_SQL = _mart_sql("dim_product")
DIM_ORDER_SQL = _mart_sql("dim_order")
DIM_DATE_SQL = _mart_sql("dim_date")
FACT_ORDER_ITEM_SQL = _mart_sql("fact_order_item")
FACT_SHIPPING_PERFORMANCE_SQL = _mart_sql("fact_shipping_performance")
FACT_INVENTORY_MOVEMENT_SQL = _mart_sql("fact_inventory_movement")
STAR_VIEW_SQL = _mart_sql("star_view")

_ON_TIME = "(delay_between_real_scheduled >= 0 and order_status is not null and order_status <> 'CANCELED')"
_IN_FULL = "(order_status in ('COMPLETE', 'CLOSED'))"
_CANCELLED = "(order_status = 'CANCELED')"


def _share(cond: str) -> str:
    return f"cast(count(*) filter (where {cond}) as double) / nullif(count(*), 0)"


OVERVIEW_KPIS_SQL = _FEED_MARTS + f"""select count(*) as total_orders, sum(sales) as revenue,
  {_share(_ON_TIME + ' and ' + _IN_FULL)} as otif_pct, {_share(_ON_TIME)} as otd_pct, {_share(_CANCELLED)} as cancelled_pct
from star_view"""

ORDER_VALUE_KPIS_SQL = _FEED_MARTS + """select
  cast(sum(sales) as double) / nullif(count(*), 0) as revenue_per_order,
  cast(sum(sales) as double) / nullif(count(distinct order_key), 0) as average_order_value,
  (select avg(p) from (select sum(order_profit_per_order) as p from star_view group by order_key)) as avg_profit_per_order,
  cast(sum(sales) as double) / nullif((select count(distinct customer_key) from dim_customer), 0) as revenue_per_customer
from star_view"""

MONTHLY_TREND_SQL = _FEED_MARTS + """select cast(year(order_date) as integer) as order_year, cast(month(order_date) as integer) as order_month,
  count(*) as total_orders, sum(sales) as revenue from star_view group by 1, 2"""

SEGMENT_BREAKDOWN_SQL = _FEED_MARTS + """select customer_segment, count(*) as total_orders, sum(sales) as revenue
from star_view group by customer_segment"""

DELIVERY_KPIS_BY_MARKET_SQL = _FEED_MARTS + f"""select market, count(*) as total_orders, {_share(_ON_TIME)} as otd_pct,
  {_share(_ON_TIME + ' and ' + _IN_FULL)} as otif_pct, {_share(_CANCELLED)} as cancelled_pct from star_view group by market"""

LATE_DELIVERY_RISK_BY_MARKET_SQL = _FEED_MARTS + """select market, count(*) as orders, avg(late_delivery_risk) as late_risk_share
from ship_orders group by market"""

SHIPPING_MODE_ANALYSIS_SQL = _FEED_MARTS + """select shipping_mode, count(*) as orders,
  cast(count(*) as double) / (select count(*) from fact_shipping_performance) as share_of_orders,
  avg(late_delivery_risk) as late_rate from ship_orders group by shipping_mode"""

SCHEDULED_VS_ACTUAL_SQL = _FEED_MARTS + """select shipping_mode, count(*) as orders,
  avg(days_for_shipment_scheduled) as avg_scheduled_days, avg(days_for_shipping_real) as avg_real_days,
  avg(delay_between_real_scheduled) as avg_delay from ship_orders group by shipping_mode"""

REGIONAL_LATE_RATES_SQL = _FEED_MARTS + """select market, order_region, count(*) as orders, avg(late_delivery_risk) as late_rate
from ship_orders group by market, order_region"""

PROFIT_MARGIN_BY_CATEGORY_SQL = _FEED_MARTS + """select category_name, sum(sales) as revenue, sum(order_profit_per_order) as profit,
  cast(sum(order_profit_per_order) as double) / nullif(cast(sum(sales) as double), 0) as profit_margin
from star_view group by category_name"""

PROFITABILITY_SLICES_SQL = _FEED_MARTS + """, sliced as (
  select 'category' as slice_type, category_name as slice_value, * from star_view
  union all select 'segment', customer_segment, * from star_view
  union all select 'market', market, * from star_view
  union all select 'month', strftime(order_date, '%Y-%m'), * from star_view)
select slice_type, slice_value, sum(sales) as revenue,
  cast(sum(sales) as double) / nullif(count(distinct order_key), 0) as average_order_value,
  cast(sum(sales) as double) / nullif(count(distinct customer_key), 0) as revenue_per_customer,
  cast(sum(order_profit_per_order) as double) / nullif(cast(sum(sales) as double), 0) as profit_margin
from sliced group by slice_type, slice_value"""

DISCOUNT_IMPACT_SQL = _FEED_MARTS + """select cast(floor(order_item_discount_rate * 20) as integer) as band, count(*) as items,
  sum(sales) as revenue, sum(order_item_discount) as discount, sum(order_profit_per_order) as profit
from fact_order_item group by 1"""

_STG = f"with stg as ({_staging_select('order_feed')})\n"

_LATEST_STOCK = """latest as (select warehouse_name, warehouse_type, warehouse_city, warehouse_country, warehouse_capacity, product_name,
    arg_max_null(stock_on_hand_after_movement, (movement_date is not null, movement_date, order_item_id is not null, order_item_id,
      stock_on_hand_after_movement is not null, stock_on_hand_after_movement)) as stock
  from stg where warehouse_name is not null
  group by warehouse_name, warehouse_type, warehouse_city, warehouse_country, warehouse_capacity, product_name),
levels as (select warehouse_name, warehouse_type, warehouse_city, warehouse_country, warehouse_capacity,
    count(product_name) as products, sum(stock) as stock_on_hand
  from latest group by warehouse_name, warehouse_type, warehouse_city, warehouse_country, warehouse_capacity)
"""

WAREHOUSE_STOCK_LEVELS_SQL = _STG + ", " + _LATEST_STOCK + "select * from levels"

CAPACITY_UTILIZATION_SQL = _STG + ", " + _LATEST_STOCK + """select warehouse_name, warehouse_type, warehouse_city, warehouse_country,
  warehouse_capacity, stock_on_hand, cast(stock_on_hand as double) / nullif(cast(warehouse_capacity as double), 0) as utilization
from levels"""

MOVEMENT_BREAKDOWN_SQL = _STG + """select movement_type_name, movement_direction, count(*) as movements, sum(quantity_moved) as quantity,
  cast(sum(quantity_moved * unit_cost_at_movement) as decimal(38,2)) as cost
from stg group by movement_type_name, movement_direction"""

INVENTORY_TURNOVER_SQL = _STG + """, m as (select cast(year(movement_date) as integer) as year, cast(month(movement_date) as integer) as month, *
  from stg where movement_date is not null),
cogs as (select year, month, cast(sum(quantity_moved * unit_cost_at_movement) filter (where movement_direction = 'OUT') as decimal(38,2)) as cogs
  from m group by year, month),
pairs as (select year, month, avg(stock_on_hand_after_movement * unit_cost_at_movement) as v
  from m group by year, month, warehouse_name, warehouse_city, warehouse_country, product_name),
inv as (select year, month, sum(cast(v as double)) as avg_inventory_value from pairs group by year, month)
select c.year, c.month, c.cogs, i.avg_inventory_value,
  case when i.avg_inventory_value <> 0 then cast(c.cogs as double) / i.avg_inventory_value end as turnover
from cogs c join inv i on c.year = i.year and c.month = i.month"""


def _staging_quality_sql() -> str:
    from cargoline.plans.quality import STAGING_NOT_NULL

    arms = [
        f"select 'stg_supply_chain' as table_name, {_q(c)} as column_name, 'not_null' as check_name, "
        f"count(*) filter (where {c} is null) as failures from stg"
        for c in STAGING_NOT_NULL
    ]
    arms.append(
        "select 'stg_supply_chain', 'late_delivery_risk', 'accepted_values', "
        "count(distinct late_delivery_risk) filter (where late_delivery_risk not in (0, 1)) from stg"
    )
    return _STG + "\nunion all\n".join(arms)


def _assertions_sql(assertions) -> str:
    arms = []
    for table, column, check, parent in assertions:
        head = f"select {_q(table)} as table_name, {_q(column)} as column_name, {_q(check)} as check_name, "
        if check == "not_null":
            arms.append(head + f"null as parent, count(*) filter (where {column} is null) as failures from {table}")
        elif check == "unique":
            arms.append(
                head + f"null as parent, (select count(*) from (select {column} from {table} where {column} is not null "
                f"group by {column} having count(*) > 1)) as failures"
            )
        else:
            ptable, pcol = parent.split(".")
            arms.append(
                head + f"{_q(parent)} as parent, count(*) as failures from {table} c where c.{column} is not null "
                f"and not exists (select 1 from {ptable} p where p.{pcol} = c.{column})"
            )
    return _FEED_MARTS + "\nunion all\n".join(arms)


def _build_quality_sql():
    from cargoline.plans.quality import INVENTORY_MOVEMENT_ASSERTIONS, MART_ASSERTIONS

    return _staging_quality_sql(), _assertions_sql(MART_ASSERTIONS), _assertions_sql(INVENTORY_MOVEMENT_ASSERTIONS)


STAGING_QUALITY_REPORT_SQL, MART_QUALITY_REPORT_SQL, INVENTORY_MOVEMENT_QUALITY_SQL = _build_quality_sql()

def _unresolved_sql() -> str:
    from cargoline.plans.quality import FOREIGN_KEYS

    arms = [
        f"select {_q(t)} as table_name, {_q(c)} as column_name, count(*) as rows, count(*) filter (where {c} is null) as null_keys from {t}"
        for t, c in FOREIGN_KEYS
    ]
    return _FEED_MARTS + "\nunion all\n".join(arms)


UNRESOLVED_KEY_REPORT_SQL = _unresolved_sql()

RAW_NOT_EMPTY_CHECK_SQL = "select 'order_feed' as table_name, count(*) as row_count, count(*) > 0 as passed from order_feed"


def full_build_sql(staging_query: str, mart: str) -> str:
    """Reference SQL of one mart (or ``star_view``) built in full from the
    staging rows that ``staging_query`` returns."""
    return _marts_ctes(staging_query) + f"select * from {mart}"


def fact_order_item_sql(staging_query: str, products_query: str) -> str:
    """Reference SQL of the order-item fact over given staging rows and a
    given product dimension (for example the stored, refreshed one)."""
    return f"""with stg as ({staging_query}), dim_product as ({products_query})
select {_sk('s.order_item_id')} as order_item_key, s.order_item_id,
  case when s.order_id is not null then {_sk('s.order_id')} end as order_key, p.product_key,
  s.product_price, s.sales, s.sales_per_customer, s.order_item_quantity, s.order_item_product_price, s.order_item_discount,
  s.order_item_discount_rate, s.order_item_total, s.order_item_profit_ratio, s.order_profit_per_order, s.benefit_per_order
from stg s left join dim_product p on s.product_name = p.product_name and s.product_description = p.product_description
  and s.product_image = p.product_image and s.product_status = p.product_status"""


CUSTOMER_RETENTION_SQL = f"""
with monthly as (
    select customer_fname, customer_lname, customer_segment, customer_street, customer_country,
           date_trunc('month', order_date) as month, sum(sales) as revenue
    from ({STAGING_BUILD_SQL})
    where order_date is not null and customer_fname is not null and customer_lname is not null
      and customer_segment is not null and customer_street is not null and customer_country is not null
    group by all
), cohort as (
    select *, min(month) over (partition by customer_fname, customer_lname, customer_segment, customer_street, customer_country) as first
    from monthly
)
select strftime(first, '%Y-%m') as cohort_month, date_diff('month', first, month) as months_since, count(*) as customers,
       sum(revenue) as revenue, count(*) / max(count(*)) over (partition by first) as retention
from cohort group by first, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
with held as (
    select distinct order_id, product_name as product from ({STAGING_BUILD_SQL})
    where order_id is not null and product_name is not null
), alone as (select product, count(*) as orders from held group by product)
select a.product as product_a, b.product as product_b, count(*) as orders_together,
       count(*)::double * (select count(distinct order_id) from held) / (any_value(x.orders)::double * any_value(y.orders)) as lift
from held a join held b on a.order_id = b.order_id and a.product < b.product
join alone x on x.product = a.product join alone y on y.product = b.product
group by a.product, b.product
"""

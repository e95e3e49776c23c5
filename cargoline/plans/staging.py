"""Clean the 64-column raw feed into the 57-column staging table.

One narrow ``select`` per row: no shuffle, filters nothing, and every
expression is a built-in so the whole projection runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargoline.functions import cleanse as C
from cargoline.schemas import STAGING_NAMES

# Text columns that staging passes through without trimming.
UNTRIMMED_TEXT = ("Type", "Delivery_Status", "Customer_Email", "Customer_Password")


def staging_sql(lenient: bool = False) -> dict[str, str]:
    """Each staging column as Spark SQL over the raw column names."""
    r = C.ident
    t = C.trim_sql

    def money(n: str) -> str:
        return C.decimal_or_zero_sql(n, 2)

    def ratio(n: str) -> str:
        return C.decimal_or_zero_sql(n, 4)

    def order_ts(n: str) -> str:
        if lenient:
            return C.parse_date_lenient_sql(n)
        return C.parse_date_strict_sql(n, C.ORDER_TS_FORMAT, n)

    def move_date(n: str) -> str:
        if lenient:
            return C.parse_date_lenient_sql(n)
        return C.parse_date_strict_sql(n, C.MOVEMENT_DATE_FORMAT, n)

    return {
        "order_type": r("Type"),
        "days_for_shipping_real": r("Days_for_shipping_real"),
        "days_for_shipment_scheduled": r("Days_for_shipment_scheduled"),
        "benefit_per_order": money("Benefit_per_order"),
        "sales_per_customer": money("Sales_per_customer"),
        "delivery_status": r("Delivery_Status"),
        "late_delivery_risk": r("Late_delivery_risk"),
        "category_name": t("Category_Name"),
        "customer_city": t("Customer_City"),
        "customer_country": C.standardize_country_sql("Customer_Country"),
        "customer_email": r("Customer_Email"),
        "customer_fname": t("Customer_Fname"),
        "customer_lname": t("Customer_Lname"),
        "customer_password": r("Customer_Password"),
        "customer_segment": t("Customer_Segment"),
        "customer_state": C.null_if_digits_sql("Customer_State", null_empty=lenient),
        "customer_street": t("Customer_Street"),
        "customer_zipcode": r("Customer_Zipcode"),
        "department_name": t("Department_Name"),
        "latitude": r("Latitude"),
        "longitude": r("Longitude"),
        "market": t("Market"),
        "order_city": C.repair_mojibake_sql("Order_City"),
        "order_country": C.repair_country_sql("Order_Country"),
        "order_date": order_ts("Order_Date"),
        "order_id": r("Order_Id"),
        "order_item_discount": money("Order_Item_Discount"),
        "order_item_discount_rate": ratio("Order_Item_Discount_Rate"),
        "order_item_id": r("Order_Item_Id"),
        "order_item_product_price": money("Order_Item_Product_Price"),
        "order_item_profit_ratio": ratio("Order_Item_Profit_Ratio"),
        "order_item_quantity": r("Order_Item_Quantity"),
        "sales": money("Sales"),
        "order_item_total": money("Order_Item_Total"),
        "order_profit_per_order": money("Order_Profit_Per_Order"),
        "order_region": t("Order_Region"),
        "order_state": C.repair_mojibake_sql("Order_State"),
        "order_status": t("Order_Status"),
        "order_zipcode": r("Order_Zipcode"),
        "product_description": C.default_text_sql("Product_Description"),
        "product_image": t("Product_Image"),
        "product_name": t("Product_Name"),
        "product_price": money("Product_Price"),
        "product_status": r("Product_Status"),
        "shipping_date": order_ts("Shipping_Date"),
        "shipping_mode": t("Shipping_Mode"),
        "movement_date": move_date("Movement_Date"),
        "quantity_moved": r("Quantity_Moved"),
        "unit_cost_at_movement": money("Unit_Cost_At_Movement"),
        "stock_on_hand_after_movement": r("Stock_On_Hand_After_Movement"),
        "movement_type_name": t("Movement_Type_Name"),
        "movement_direction": t("Movement_Direction"),
        "warehouse_name": t("Warehouse_Name"),
        "warehouse_type": t("Warehouse_Type"),
        "warehouse_city": t("Warehouse_City"),
        "warehouse_country": t("Warehouse_Country"),
        "warehouse_capacity": r("Warehouse_Capacity"),
    }


def stage_raw(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Clean raw feed rows into staging rows, one for one.

    Strict mode fails the job on an unparseable date. Lenient mode, the second
    warehouse's variant, turns such dates into null and also nulls an empty
    customer state. The whole projection is one ``selectExpr``.
    """
    exprs = staging_sql(lenient)
    return raw.selectExpr(*[f"{exprs[n]} as {n}" for n in STAGING_NAMES])

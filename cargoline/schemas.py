"""Schemas of the raw order feed and the staging table.

The raw feed has 64 nullable columns in file order. Ids, day counts, flags,
quantities, zip codes, status and capacity are 64-bit integers; money, ratios
and coordinates are doubles; dates arrive as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 64 raw feed columns in file order, with their Spark types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Type", T.StringType()),
    ("Days_for_shipping_real", T.LongType()),
    ("Days_for_shipment_scheduled", T.LongType()),
    ("Benefit_per_order", T.DoubleType()),
    ("Sales_per_customer", T.DoubleType()),
    ("Delivery_Status", T.StringType()),
    ("Late_delivery_risk", T.LongType()),
    ("Category_Id", T.LongType()),
    ("Category_Name", T.StringType()),
    ("Customer_City", T.StringType()),
    ("Customer_Country", T.StringType()),
    ("Customer_Email", T.StringType()),
    ("Customer_Fname", T.StringType()),
    ("Customer_Id", T.LongType()),
    ("Customer_Lname", T.StringType()),
    ("Customer_Password", T.StringType()),
    ("Customer_Segment", T.StringType()),
    ("Customer_State", T.StringType()),
    ("Customer_Street", T.StringType()),
    ("Customer_Zipcode", T.LongType()),
    ("Department_Id", T.LongType()),
    ("Department_Name", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Market", T.StringType()),
    ("Order_City", T.StringType()),
    ("Order_Country", T.StringType()),
    ("Order_Customer_Id", T.LongType()),
    ("Order_Date", T.StringType()),
    ("Order_Id", T.LongType()),
    ("Order_Item_Cardprod_Id", T.LongType()),
    ("Order_Item_Discount", T.DoubleType()),
    ("Order_Item_Discount_Rate", T.DoubleType()),
    ("Order_Item_Id", T.LongType()),
    ("Order_Item_Product_Price", T.DoubleType()),
    ("Order_Item_Profit_Ratio", T.DoubleType()),
    ("Order_Item_Quantity", T.LongType()),
    ("Sales", T.DoubleType()),
    ("Order_Item_Total", T.DoubleType()),
    ("Order_Profit_Per_Order", T.DoubleType()),
    ("Order_Region", T.StringType()),
    ("Order_State", T.StringType()),
    ("Order_Status", T.StringType()),
    ("Order_Zipcode", T.LongType()),
    ("Product_Card_Id", T.LongType()),
    ("Product_Category_Id", T.LongType()),
    ("Product_Description", T.StringType()),
    ("Product_Image", T.StringType()),
    ("Product_Name", T.StringType()),
    ("Product_Price", T.DoubleType()),
    ("Product_Status", T.LongType()),
    ("Shipping_Date", T.StringType()),
    ("Shipping_Mode", T.StringType()),
    ("Movement_Date", T.StringType()),
    ("Quantity_Moved", T.LongType()),
    ("Unit_Cost_At_Movement", T.DoubleType()),
    ("Stock_On_Hand_After_Movement", T.LongType()),
    ("Movement_Type_Name", T.StringType()),
    ("Movement_Direction", T.StringType()),
    ("Warehouse_Name", T.StringType()),
    ("Warehouse_Type", T.StringType()),
    ("Warehouse_City", T.StringType()),
    ("Warehouse_Country", T.StringType()),
    ("Warehouse_Capacity", T.LongType()),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# Raw ids that staging drops; the dimensional model keys on hashes instead.
DROPPED_RAW_IDS = (
    "Category_Id",
    "Customer_Id",
    "Department_Id",
    "Order_Customer_Id",
    "Order_Item_Cardprod_Id",
    "Product_Card_Id",
    "Product_Category_Id",
)

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(18, 4)

# The 57 staging columns in table order.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_type", T.StringType()),
    ("days_for_shipping_real", T.LongType()),
    ("days_for_shipment_scheduled", T.LongType()),
    ("benefit_per_order", MONEY),
    ("sales_per_customer", MONEY),
    ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.LongType()),
    ("category_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_fname", T.StringType()),
    ("customer_lname", T.StringType()),
    ("customer_password", T.StringType()),
    ("customer_segment", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_zipcode", T.LongType()),
    ("department_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("market", T.StringType()),
    ("order_city", T.StringType()),
    ("order_country", T.StringType()),
    ("order_date", T.DateType()),
    ("order_id", T.LongType()),
    ("order_item_discount", MONEY),
    ("order_item_discount_rate", RATIO),
    ("order_item_id", T.LongType()),
    ("order_item_product_price", MONEY),
    ("order_item_profit_ratio", RATIO),
    ("order_item_quantity", T.LongType()),
    ("sales", MONEY),
    ("order_item_total", MONEY),
    ("order_profit_per_order", MONEY),
    ("order_region", T.StringType()),
    ("order_state", T.StringType()),
    ("order_status", T.StringType()),
    ("order_zipcode", T.LongType()),
    ("product_description", T.StringType()),
    ("product_image", T.StringType()),
    ("product_name", T.StringType()),
    ("product_price", MONEY),
    ("product_status", T.LongType()),
    ("shipping_date", T.DateType()),
    ("shipping_mode", T.StringType()),
    ("movement_date", T.DateType()),
    ("quantity_moved", T.LongType()),
    ("unit_cost_at_movement", MONEY),
    ("stock_on_hand_after_movement", T.LongType()),
    ("movement_type_name", T.StringType()),
    ("movement_direction", T.StringType()),
    ("warehouse_name", T.StringType()),
    ("warehouse_type", T.StringType()),
    ("warehouse_city", T.StringType()),
    ("warehouse_country", T.StringType()),
    ("warehouse_capacity", T.LongType()),
]

STAGING_NAMES: list[str] = [name for name, _ in STAGING_COLUMNS]

STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])

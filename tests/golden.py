"""A hand-made batch of landed order lines (all values made up for the tests).

Two files, a.csv and b.csv, with multi-line orders, an order re-sent in the
later file, a quoted comma and quote in a name, a null token, a leap day, one
customer id with two names and one product name with two ids; plus rows of
files the loads must ignore (notes.txt, C.CSV, old/d.csv).
"""

import datetime as dt

from starmart import schemas

A = dt.datetime(2022, 1, 1, 10, 0)
B = dt.datetime(2022, 1, 2, 10, 0)

ROWS = [
    # order_id, order_date, customer_id, customer_name, product_id, product_name, category,
    # sub_category, quantity, sales, region, source_file, source_line, loaded_at
    ("O-1", "1/4/2020", "C-1", "Ada Park", "P-1", 'Frame, 8" oak', "Furniture", "Decor", "2", "100.50", None, "a.csv", 2, A),
    ("O-1", "1/4/2020", "C-1", "Ada Park", "P-2", "Stapler", "Office", "Tools", "1", "20.25", None, "a.csv", 3, A),
    ("O-2", "1/5/2020", "C-2", "Ben Ruiz", "P-2", "Stapler XL", "Office", "Tools", "3", "60.75", None, "a.csv", 4, A),
    ("O-3", "2/29/2020", "C-3", "Ada Park", "P-3", "Stapler", "Office", "Tools", "1", "10.1234", None, "a.csv", 5, A),
    ("O-4", "12/31/2021", "C-2", "Benjamin Ruiz", "P-4", "Monitor", "Technology", "Screens", "1", "300.00", "West", "b.csv", 2, B),
    ("O-5", "4/5/2021", "C-4", "Cy Okafor", "P-5", "Cable", "Technology", "Wires", "2", "NA", "East", "b.csv", 3, B),
    ("O-2", "1/5/2020", "C-2", "Ben Ruiz", "P-2", "Stapler", "Office", "Tools", "9", "999.00", "East", "b.csv", 4, B),
    ("O-9", "1/6/2020", "C-9", "Ignored", "P-9", "Ignored", "Office", "Tools", "1", "1.00", None, "notes.txt", 2, B),
    ("O-9", "1/6/2020", "C-9", "Ignored", "P-9", "Ignored", "Office", "Tools", "1", "1.00", None, "C.CSV", 2, B),
    ("O-9", "1/6/2020", "C-9", "Ignored", "P-9", "Ignored", "Office", "Tools", "1", "1.00", None, "old/d.csv", 2, B),
]


def golden_lines(spark):
    return spark.createDataFrame(ROWS, schemas.struct_type(schemas.LANDED_LINES))

"""Small invoice tables built by the tests; every value is made up for the tests."""

from decimal import Decimal

from tillroll.sources.tables import INVOICE_TYPES

INVOICE_SCHEMA = ", ".join(f"{c} {t}" for c, t in INVOICE_TYPES.items())

# Reaches all six segments and holds a repeat (2.50 vs 2.500), a return, an
# anonymous line, missing description, country and price, a week boundary
# and an empty month.
EDGE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
A01,S1,MUG,10,1/7/2024 23:59,2.50,1,France
A01,S1,MUG,10,1/7/2024 23:59,2.500,1,France
A02,S2,"LAMP, 12"" TALL",2,1/8/2024 0:00,40.00,1,France
A03,S3,CAFÉ SET,4,2/29/2024 12:00,15.00,1,France
A04,S1,MUG,8,4/2/2024 9:00,2.50,1,France
A05,S1,MUG,2,4/1/2024 10:00,2.50,2,Spain
A06,S3,CAFÉ SET,1,4/2/2024 8:00,15.00,2,Spain
A07,S2,"LAMP, 12"" TALL",5,4/1/2024 18:00,40.00,3,Spain
A08,S4,,3,2/20/2024 9:00,1.00,4,NA
A09,S1,MUG,4,1/2/2024 9:00,2.50,5,Italy
A10,S3,CAFÉ SET,3,1/3/2024 9:00,15.00,5,Italy
C11,S3,CAFÉ SET,-1,1/4/2024 9:00,15.00,5,Italy
A12,S4,PEN,6,1/15/2024 9:00,,9,Italy
A13,S4,PEN,1,1/15/2024 9:00,1.00,10,Italy
A14,S1,MUG,99,5/1/2024 9:00,2.50,,France
"""


def edge_rows():
    """The edge table as typed rows (what reading the CSV above gives)."""
    import csv
    import io

    rows = []
    for rec in csv.DictReader(io.StringIO(EDGE_CSV)):
        def val(name):
            v = rec[name]
            return None if v in ("", "NA") else v

        rows.append(
            (
                val("InvoiceNo"),
                val("StockCode"),
                val("Description"),
                int(rec["Quantity"]),
                val("InvoiceDate"),
                Decimal(rec["UnitPrice"]) if rec["UnitPrice"] else None,
                int(rec["CustomerID"]) if rec["CustomerID"] else None,
                val("Country"),
            )
        )
    return rows


def edge_lines(spark):
    return spark.createDataFrame(edge_rows(), INVOICE_SCHEMA)

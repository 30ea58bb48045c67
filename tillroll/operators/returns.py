"""Which sale each returned unit came from."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PRODUCT = ("CustomerID", "StockCode")


def return_matching(prepared: DataFrame) -> DataFrame:
    """Returned units by the sale they came from: the customer's latest of that product not returned yet.

    One row for each return and sale that share units, and one without a sale for what
    no sale is left for. At one instant sales count before returns, then invoices in text
    order. Lines of one invoice and instant are added up first. The rest is read in order
    of time, and a task remembers only the open sales of one customer and product at a
    time; products a customer never returned don't get that far.
    """
    lines = prepared.where((F.col("Quantity") != 0) & F.col("InvoiceDate").isNotNull() & F.col("StockCode").isNotNull())
    events = lines.groupBy(*_PRODUCT, "InvoiceDate", "InvoiceNo", (F.col("Quantity") < 0).alias("returned")).agg(F.sum("Quantity").alias("units"))
    ever_returned = F.max("returned").over(Window.partitionBy(*_PRODUCT))
    in_order = (
        events.repartition(*_PRODUCT)
        .withColumn("ever", ever_returned)
        .where("ever")
        .sortWithinPartitions(*_PRODUCT, "InvoiceDate", "returned", F.col("InvoiceNo").asc_nulls_first())
        .select(*_PRODUCT, "InvoiceNo", "InvoiceDate", "units")
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, time = pa.string(), pa.timestamp("us")
        names = ("CustomerID", "StockCode", "return_invoice", "return_time", "sale_invoice", "sale_time", "units")
        schema = pa.schema(list(zip(names, (pa.int64(), text, text, time, text, time, pa.int64()))))
        product, sales = None, []  # sales with units left, the latest at the end
        for batch in batches:
            found = []
            for customer, code, invoice, at, units in zip(*[column.to_pylist() for column in batch.columns]):
                if (customer, code) != product:
                    product, sales = (customer, code), []
                if units > 0:
                    sales.append((invoice, at, units))
                while units < 0:
                    sale_invoice, sale_time, left = sales.pop() if sales else (None, None, -units)
                    taken = min(left, -units)
                    found.append((customer, code, invoice, at, sale_invoice, sale_time, taken))
                    units += taken
                    if left > taken:
                        sales.append((sale_invoice, sale_time, left - taken))
            columns = zip(*found) if found else [[] for _ in names]
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

    return in_order.mapInArrow(
        match,
        "CustomerID long, StockCode string, return_invoice string, return_time timestamp_ntz, sale_invoice string, sale_time timestamp_ntz, units long",
    )


def _matching_sql() -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    return f"""
WITH events AS (SELECT CustomerID, StockCode, InvoiceDate AS t, InvoiceNo AS i, Quantity < 0 AS returned, CAST(SUM(Quantity) AS BIGINT) AS q
                FROM ({PREPARED_LINES_SQL}) WHERE Quantity <> 0 AND InvoiceDate IS NOT NULL AND StockCode IS NOT NULL GROUP BY ALL),
levels AS (SELECT *, ROW_NUMBER() OVER w AS n, CAST(SUM(q) OVER w AS BIGINT) AS held FROM events
           WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY t, returned, i NULLS FIRST)),
units AS (SELECT *, UNNEST(generate_series(LEAST(held, held - q) + 1, GREATEST(held, held - q))) AS unit FROM levels),
matched AS (SELECT *, LAG(i) OVER w AS sale_invoice, LAG(t) OVER w AS sale_time FROM units
            WINDOW w AS (PARTITION BY CustomerID, StockCode, unit ORDER BY n))
SELECT CustomerID, StockCode, i AS return_invoice, t AS return_time, sale_invoice, sale_time, COUNT(*) AS units
FROM matched WHERE returned GROUP BY ALL"""


# Reference SQL (DuckDB) over ``invoice_lines``. It numbers the units a customer holds: the
# return of the n-th unit gives back what the last sale of an n-th unit brought.
RETURN_MATCHING_SQL = _matching_sql()

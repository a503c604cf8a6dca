import datetime as dt

from cargolens.operators.ingest import CLEAN_COLUMNS, clean_order_lines
from cargolens.sources.feed import CSV_HEADER_NAMES, FEED_COLUMNS, read_order_csv


def test_latin1_csv_cleans_to_typed_lines(spark, tmp_path):
    # A made-up two-line export in the shop system's CSV layout, Latin-1 encoded.
    headers = list(CSV_HEADER_NAMES) + ["Extra Column"]
    first = {h: "" for h in headers}
    first.update({
        "Order Id": "77", "order date (DateOrders)": "6/3/2023 9:05", "shipping date (DateOrders)": "2023-06-05",
        "Category Name": " Café Equipment ", "Market": "Westvale", "Sales": "1,299.50", "Order Item Quantity": "3.0",
        "Late_delivery_risk": "1", "Days for shipping (real)": "5", "Days for shipment (scheduled)": "2",
        "Department Name": "NA", "Product Price": "12.5", "Extra Column": "kept",
    })
    second = dict(first)
    second.update({"Order Id": "78", "Sales": "25", "order date (DateOrders)": "2023-02-30"})
    third = dict(first)
    third.update({"Order Id": "79", "Sales": "2.5e1", "Type": "CARD"})

    def line(row):
        return ",".join('"' + row[h].replace('"', '""') + '"' for h in headers)

    path = tmp_path / "export.csv"
    path.write_bytes(("\n".join([",".join(headers), line(first), line(second), line(third)]) + "\n").encode("latin-1"))
    raw = read_order_csv(spark, str(path))
    assert set(FEED_COLUMNS) <= set(raw.columns) and "Extra Column" in raw.columns
    lines = clean_order_lines(raw).collect()
    # Line 77 has a thousands separator in revenue and 78 an impossible date: both are dropped.
    assert [r.order_id for r in lines] == [79]
    r = lines[0]
    assert list(r.asDict()) == CLEAN_COLUMNS
    assert r.order_date == dt.datetime(2023, 6, 3, 9, 5)
    assert r.shipping_date == dt.datetime(2023, 6, 5)
    assert r.product_category == "Café Equipment"
    assert r.department == "nan"
    assert (r.quantity, r.revenue, r.delivery_delay_days, r.order_day_of_week) == (3, 25.0, 3, 5)
    assert r.payment_type == "CARD" and r.sub_region is None

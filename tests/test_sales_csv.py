"""CSV sales files: columns by name, quoted text, missing files and headers."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tempora.sources.sales import load_sales_history, read_sales_file

NAMES = "sale_date,product_id,store_id,quantity_sold,revenue,is_promotion,temperature,precipitation,humidity,wind_speed"


def test_columns_are_found_by_name_and_quotes_hold(spark, tmp_path):
    # Made-up deliveries: one has the columns reversed and a note with a comma, quotes and a line break.
    (tmp_path / "a.csv").write_text(f"{NAMES}\n2024-01-01,1,2,0.1,5.25,true,,NaN,40,1e-3\n01/02/2024,1,2,1,1,true,,,,\n")
    reverse = ",".join(NAMES.split(",")[::-1])
    (tmp_path / "b.csv").write_text(f'note,{reverse}\n"a, ""b""\nc",1,2,3,4,false,6,7,2,1,2024-01-02\n')
    clean, quarantine = load_sales_history(spark, str(tmp_path))
    assert sorted(map(tuple, clean.collect())) == [
        (1, 2, dt.date(2024, 1, 1), 0.1, 5.25, True, None, None, 40.0, 0.001),
        (1, 2, dt.date(2024, 1, 2), 7.0, 6.0, False, 4.0, 3.0, 2.0, 1.0),
    ]
    assert [(r.sale_date, r.reason) for r in quarantine.collect()] == [("01/02/2024", "bad_date")]


def test_a_missing_file_or_header_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_sales_history(spark, str(tmp_path / "none.csv"))
    (tmp_path / "headless.csv").write_text("2024-01-01,1,2,0.1,5.25,true,,,40,1\n")
    with pytest.raises(Exception, match="no header line"):
        load_sales_history(spark, str(tmp_path / "headless.csv"))[0].collect()


def test_records_are_read_wide_only_for_a_wide_header(spark, tmp_path):
    row = "2024-01-01,1,2,3,4,true,5,6,7,8"
    (tmp_path / "a.csv").write_text(f"{NAMES}\n{row}\n")
    narrow = read_sales_file(spark, str(tmp_path))
    assert "c200" not in narrow._jdf.queryExecution().toString()
    (tmp_path / "b.csv").write_text(f"{'other,' * 200}{NAMES}\n{',' * 200}{row}\n")
    assert read_sales_file(spark, str(tmp_path)).distinct().count() == 1
    assert read_sales_file(spark, str(tmp_path)).count() == 2

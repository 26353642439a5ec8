"""Cell cleaning rules on small, deliberately awkward values."""

from pyspark.sql import functions as F

from wharf.functions.cells import blank_to_null, clean_id, date_format_of, is_bigint_text, is_number_text, sales_date, strict_bigint, unquote
from wharf.operators.conform import conformed_value


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_clean_id_handles_quotes_spaces_and_junk(spark):
    values = ["5", "'5'", " '12' ", "N/A", "120.50", "-3", "''", None, "  ", "9223372036854775808", "O'Neil"]
    assert one_col(spark, values, clean_id) == [5, 5, 12, None, None, -3, None, None, None, None, None]


def test_unquote_keeps_inner_apostrophes(spark):
    assert one_col(spark, ["'5'", "O'Neil", "'Bob's'"], unquote) == ["5", "O'Neil", "Bob's"]


def test_blank_to_null(spark):
    assert one_col(spark, [" a ", "   ", "", None], blank_to_null) == ["a", None, None, None]


def test_sales_date_formats_and_impossible_dates(spark):
    import datetime as dt

    values = ["2023-02-05", "05/02/2023", "2023-02-05 12:30:00", "31/02/2023", "TBC", " 2023-02-05 ", "2023-2-5", "2023-02-05 25:00:00"]
    got = one_col(spark, values, lambda c: sales_date(blank_to_null(c)))
    d = dt.date(2023, 2, 5)
    assert got == [d, d, d, None, None, d, None, None]
    fmts = one_col(spark, values + [None, " "], date_format_of)
    assert fmts == ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss", "invalid", "invalid", "yyyy-MM-dd",
                    "invalid", "invalid", "null", "null"]


def test_a_final_line_break_is_part_of_a_cell(spark):
    assert one_col(spark, ["5\n", "-7\r\n", "8"], strict_bigint) == [None, None, 8]
    assert one_col(spark, ["5\n", "1.5\n", "2"], is_number_text) == [False, False, True]
    assert one_col(spark, ["2023-02-05\n"], sales_date) == [None]


def test_number_shapes(spark):
    values = ["1", "+1", "-1", "1.5", "1e5", ".5", "NaN", "Infinity", " 1", "1d", "1e999"]
    assert one_col(spark, values, is_bigint_text) == [True, True, True] + [False] * 8
    assert one_col(spark, values, is_number_text) == [True] * 6 + [False] * 5


def test_conformed_text_rules(spark):
    df = spark.createDataFrame([(" eur ", " SOLD ", "  Café X  ")], "cost_currency string, status string, category string")
    r = df.select(conformed_value("cost_currency"), conformed_value("status"), conformed_value("category")).first()
    assert tuple(r) == ("EUR", "sold", "Café X")

"""Reading extracts as files."""

from ledgerflow.session import fresh_dir
from ledgerflow.sources import scan_csv, scan_transactions


def test_csv_values(spark):
    path = f"{fresh_dir(spark, 'csv')}/t"
    # A made-up extract with an empty value, empty text, a quote and a line break.
    spark.createDataFrame([('id,a\n1,\n2,""\n3,"say ""hi"", twice\nover"\n4, x ',)], "text string").coalesce(1).write.text(path)
    got = {r.id: r.a for r in scan_csv(spark, path).collect()}
    assert got == {"1": None, "2": "", "3": 'say "hi", twice\nover', "4": " x "}


def test_transaction_lines(spark):
    path = f"{fresh_dir(spark, 'jsonl')}/t"
    # Made-up transactions: an exact number, text, blanks and a broken line.
    lines = ['{"transaction_id":"a","amount":12345678.90,"other":1}', '{"transaction_id":"b","amount":"n/a","metadata":{}}',
             "  ", '{"transaction_id":"c"']
    spark.createDataFrame([(line,) for line in lines], "text string").coalesce(1).write.text(path)
    rows = scan_transactions(spark, path).collect()
    assert {(r.transaction_id, r._corrupt_record) for r in rows} == {("a", None), ("b", None), (None, lines[3])}
    by_id = {r.transaction_id: r for r in rows}
    assert float(by_id["a"].amount) == 12345678.90 and "E" not in by_id["a"].amount
    assert by_id["b"].amount == "n/a" and by_id["b"].metadata is not None and by_id["a"].metadata is None

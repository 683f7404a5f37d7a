import datetime as dt

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql
from tidemark.plans import invoices
from tidemark.sources.tables import BackupSource

FIRST, LAST = dt.date(2024, 5, 1), dt.date(2024, 5, 21)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_result_sql(spark, sf):
    d = sf_dir(sf)
    sql = invoices.INVOICE_DELTA_LOAD_SQL.format(first=FIRST, last=LAST)
    assert_matches_sql(invoices.run_invoice_delta_load(spark, d, FIRST, LAST), d, sql)


def test_reloaded_days_and_lines_that_do_not_fit(spark, scratch_dir):
    """Made-up invoices; the second load has corrected lines."""
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    header = "amount|id|customer_id|issued_on|note"

    def source(*lines):
        rows = [(days[1], "s", "invoices", "_HEADER_000", header), *((days[1], "s", "invoices", "part-0", x) for x in lines)]
        files = [(f"{d:%Y%m%d}/s/invoices/part-0", f"{d:%Y%m%d}", "s", "invoices", "part-0", 1, dt.datetime(2024, 1, 2)) for d in days]
        return BackupSource(
            spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, file_name string, line string"),
            spark.createDataFrame(files, "file_path string, dump_dir string, schema_name string, table_name string, file_name string, "
                                         "size_bytes long, modified_at timestamp_ntz"),
        )

    root = f"{scratch_dir}/table"
    bad = ["1.5|2|3|2024-01-01|", "1.50|x|3|2024-01-01|", "1.50|2|3|2024-02-30|", "1.50|2|3|2024-01-01", "1.50|99999999999999999999|3|2024-01-01|"]
    got = invoices.load_invoices(spark, source("1.50|2|3|2024-01-01| a ", "1.50|2|3|2024-01-01| a ", *bad), *days, root).collect()
    assert [(r.id, r.customer_id, str(r.amount), r.note, r.channel) for r in got] == [(2, 3, "1.50", " a ", None)] * 2
    aside = spark.read.parquet(f"{root}/aside").collect()
    assert sorted(r.reason for r in aside) == ["amount", "fields", "id", "id", "issued_on"]
    assert invoices.load_invoices(spark, source(), *days, root).count() == 0

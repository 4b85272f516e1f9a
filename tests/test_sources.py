"""Raw CSV exports and zip files on disk read into the same shapes as the stored tables."""

from __future__ import annotations

import io
import os
import zipfile

from martlet.plans import marts
from martlet.sources.archives import read_archive_files, text_members, unpack_archives
from martlet.sources.tables import PURCHASES_SCHEMA, read_raw_csv, read_table


def test_csv_export_with_unnamed_first_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "purchases.csv")
    # Invented export rows; columns deliberately out of schema order, price with junk in one row.
    with open(path, "w") as fh:
        fh.write(",customer_id,t_dat,article_id,price,currency,current_exchange_rate,sales_channel_id\n")
        fh.write("0,a,2020-01-05,110047081,10.5,USD,\"{'eur': 0.5}\",2\n")
        fh.write("1,b,2020-01-06,0110047081,x,EUR,\"{'usd': 2}\",1\n")
    df = read_raw_csv(spark, path, PURCHASES_SCHEMA)
    assert df.schema == PURCHASES_SCHEMA
    rows = sorted(df.collect(), key=lambda r: r["row_num"])
    assert (rows[0]["row_num"], rows[0]["customer_id"], rows[0]["price"], rows[0]["sales_channel_id"]) == (0, "a", 10.5, 2)
    assert rows[1]["price"] is None


def test_jobs_read_csv_tables_when_no_parquet(spark, scratch_dir, small_dir):
    for name in ["purchases", "articles", "customers"]:
        read_table(spark, small_dir, name).write.option("header", "true").csv(os.path.join(scratch_dir, f"{name}.csv"))
    from_csv = marts.run_monthly_mart(spark, scratch_dir, part_date="2020-06-30", output_dir=f"{scratch_dir}/out1")
    from_parquet = marts.run_monthly_mart(spark, small_dir, part_date="2020-06-30", output_dir=f"{scratch_dir}/out2")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_zip_files_on_disk(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "zips", "batch")
    os.makedirs(folder)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.txt", "hello world")
        zf.writestr("b.md", "skip")
    with open(os.path.join(folder, "x.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    archives = read_archive_files(spark, os.path.join(scratch_dir, "zips"))
    members = text_members(unpack_archives(archives)).collect()
    assert [(m["member_index"], m["member"], m["text"]) for m in members] == [(0, "a.txt", "hello world")]

import collections
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import application_jobs, sales_reports, stream_jobs
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.warehouse import month_partition
from ledgerlens.streaming import sales as sales_stream


def arrivals(spark, data_dir, table, key, parts=5):
    """Write the table as ``parts`` files in key order, each in its own batch folder."""
    base = tempfile.mkdtemp(prefix="arrivals-")
    rows = read_table(spark, data_dir, table)
    staged = rows.repartitionByRange(parts, key).sortWithinPartitions(key)
    staged.write.parquet(f"{base}/all")
    files = sorted(f for f in os.listdir(f"{base}/all") if f.endswith(".parquet"))
    return f"{base}/all", files


def test_monthly_sales_stream_equals_batch(spark, sf_dir):
    source, _ = arrivals(spark, sf_dir, "sales_transactions", "transaction_id")
    got = sorted(map(tuple, stream_jobs.monthly_sales_stream(spark, sf_dir, source).collect()),
                 key=repr)
    want = sorted(map(tuple, sales_reports.monthly_sales(spark, sf_dir).collect()), key=repr)
    assert got == want


def test_monthly_sales_stream_survives_restart(spark, sf_dir):
    source, files = arrivals(spark, sf_dir, "sales_transactions", "transaction_id")
    live = tempfile.mkdtemp(prefix="live-")
    for i, f in enumerate(files[:2]):
        os.link(f"{source}/{f}", f"{live}/{i:03d}-{f}")
    base = tempfile.mkdtemp(prefix="report-")
    products = read_table(spark, sf_dir, "products")
    q = sales_stream.run_monthly_sales_stream(spark, live, products, f"{base}/r", f"{base}/c")
    q.awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f"{source}/{f}", f"{live}/{i:03d}-{f}")
    q = sales_stream.run_monthly_sales_stream(spark, live, products, f"{base}/r", f"{base}/c")
    q.awaitTermination()
    got = sorted(map(tuple, sales_stream.current_monthly_report(spark, f"{base}/r").collect()), key=repr)
    want = sorted(map(tuple, sales_reports.monthly_sales(spark, sf_dir).collect()), key=repr)
    assert got == want


def test_partition_stream_load(spark, sf_dir):
    source, _ = arrivals(spark, sf_dir, "sales_transactions", "transaction_id")
    got = {r.partition: r.row_count for r in stream_jobs.sales_partition_stream_load(spark, source).collect()}
    sales = read_table(spark, sf_dir, "sales_transactions")
    want = {r.p: r.n for r in sales.groupBy(month_partition("purchase_date").alias("p"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_application_stream_equals_batch(spark, sf_dir):
    source, _ = arrivals(spark, sf_dir, "loan_applications", "id")
    got = collections.Counter(map(tuple, stream_jobs.application_features_stream(spark, source).collect()))
    batch = application_jobs.scored_applications(spark, sf_dir)
    per_row = application_jobs.day_sinlastloan_per_row(spark, sf_dir)
    want = collections.Counter(
        (a.id, a.application_date, a.tot_claim_cnt_l180, a.disb_bank_loan_wo_tbc, None)
        for a in batch.collect())
    assert sum(got.values()) == sum(want.values())
    assert collections.Counter(g[:4] for g in got.elements()) == collections.Counter(w[:4] for w in want.elements())
    assert collections.Counter((g[0], g[4]) for g in got.elements()) == \
        collections.Counter(map(tuple, per_row.collect()))

"""Properties that hold for any input: line counts, partition independence, settings."""

from pyspark.sql import functions as F

from line_helpers import as_bag
from trendrank.plans import lines as L
from trendrank.plans import records as R
from trendrank.session import scale_settings
from trendrank.sources.tables import as_line_table, read_table


def test_normalization_keeps_every_line(spark, data_dir):
    lines = as_line_table(read_table(spark, f"{data_dir}/odd", "export_lines"))
    out = L.normalize_publish_time(lines)
    assert out.count() == lines.count()
    same_keys = out.groupBy("export_file", "line_no").count().exceptAll(lines.groupBy("export_file", "line_no").count())
    assert same_keys.count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = as_line_table(read_table(spark, f"{data_dir}/odd", "export_lines"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for input_parts, shuffle_parts in ((1, 1), (13, 5), (3, 31)):
            spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
            shuffled = lines.repartition(input_parts, F.rand(7))
            results.append((
                as_bag(L.top_channels(shuffled).collect()),
                as_bag(L.publish_date_counts(shuffled).collect()),
                as_bag(R.export_quality_summary(shuffled.withColumn("ingested_at", F.lit(None).cast("timestamp"))).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_scale_settings_size_partitions():
    small = scale_settings(10 * 1024**3)
    large = scale_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from trendrank.plans import videos as V

    lines = as_line_table(read_table(spark, f"{data_dir}/odd", "export_lines"))
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            records = R.parse_trending_export(lines)
            instants = sorted(r[0] for r in records.select(F.unix_micros("publish_time")).collect() if r[0] is not None)
            seen.append((instants, as_bag(V.publish_to_trend_lag(records).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]

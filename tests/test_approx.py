"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortscan import jobs


def test_patients_per_practice_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = jobs.Tables(spark, folder)
    period = jobs.audit_period()
    active = t.records().where(
        (F.col("entry_date") > F.lit(period.start)) & (F.col("entry_date") <= F.lit(period.end))
    ).select("patid").distinct()
    exact = {
        r.gpcode: r.n
        for r in t.patients().join(active, "patid", "left_semi").groupBy("gpcode")
        .agg(F.count_distinct("patid").alias("n")).collect()
    }
    est = {r.gpcode: r.patients_estimate for r in jobs.approx_patients_per_practice(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 5 if n < 100 else 0)


def test_quantiles_are_present_values_near_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = jobs.approx_haemoglobin_quantiles(spark, folder).collect()
    values = {}
    i = jobs.inputs(spark, folder)
    codes = [r.code for r in i.codes("HaemoglobinLevel").collect()]
    for r in i.records.where(F.col("read_code").isin(codes) & F.col("code_value").isNotNull()).collect():
        values.setdefault(r.read_code, []).append(r.code_value)
    for row in got:
        vs = sorted(values[row.read_code])
        assert row.rows == len(vs)
        for q, p in ((row.q05, 0.05), (row.q50, 0.5), (row.q95, 0.95)):
            assert q in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            target = p * len(vs)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vs)) + 1


def test_top_codes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = jobs.approx_top_codes(spark, folder).collect()
    assert len(got) == 20
    counts = jobs.Tables(spark, folder).records().where("read_code is not null").groupBy("read_code").count()
    exact = {r.read_code: r["count"] for r in counts.collect()}
    for r in got:
        assert r.rows_estimate == exact[r.read_code]
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {c for c, n in exact.items() if n > twentieth}
    assert must <= {r.read_code for r in got}

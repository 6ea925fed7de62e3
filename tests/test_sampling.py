from kestrel.plans import sample_jobs as sj


def _letters(spark):
    # Ten made-up rows of letter pairs.
    rows = [(i, [chr(65 + 2 * i), chr(66 + 2 * i)]) for i in range(10)]
    return spark.createDataFrame(rows, "id long, item array<string>")


def test_window_sample_job(spark, sf001):
    out = sj.district_window_sample_60s_batch(spark, sf001)
    rows = out.collect()
    inc = spark.read.parquet(f"{sf001}/incidents.parquet")
    assert sum(r.seen for r in rows) == inc.count()
    for r in rows:
        assert len(r.items) == min(3, r.seen)
        for it in r.items:
            assert it.pddistrict == r.pddistrict
    assert [f.name for f in out.schema["items"].dataType.elementType.fields][:2] == ["pdid", "timestamp"]


def test_sample_k_job(spark, sf001):
    rows = sj.incidents_sample_k(spark, sf001, k=5, seed=11).collect()
    assert len(rows) == 5

"""Spark SQL built-ins the jobs rely on directly, checked on the landed racing tables."""

from pitwall import schemas
from pitwall.sources.landing import read_landing


def test_view_star_except_lateral_alias_and_variables(spark, sf_dir):
    read_landing(spark, sf_dir, "circuits", schemas.CIRCUITS).createOrReplaceTempView("circuit_rows")
    try:
        row = spark.sql(
            "SELECT * EXCEPT (url, lat, lng), circuitRef AS ref, upper(ref) AS ref_upper "
            "FROM circuit_rows ORDER BY circuitId LIMIT 1"
        ).first()
        assert "url" not in row.asDict() and row.ref_upper == row.ref.upper()
        spark.sql("DECLARE OR REPLACE VARIABLE circuit_total BIGINT DEFAULT 0")
        spark.sql("SET VAR circuit_total = (SELECT count(*) FROM circuit_rows)")
        total = spark.sql("SELECT circuit_total").first()[0]
        assert total == spark.table("circuit_rows").count()
    finally:
        spark.catalog.dropTempView("circuit_rows")


def test_describe_profiles_as_text(spark, sf_dir):
    stats = {r.summary: r for r in read_landing(spark, sf_dir, "results", schemas.RESULTS).describe("grid").collect()}
    assert set(stats) == {"count", "mean", "stddev", "min", "max"}
    assert isinstance(stats["count"].grid, str)

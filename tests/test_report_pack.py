"""The report pack on the stored tables, and the views it leaves for SQL."""

from rxstat.operators import reports
from rxstat.plans.report_pack import stored_report_pack
from rxstat.plans.star import stored_star_view


def test_report_pack_holds_every_report(spark, odd_root):
    pack = {(r.report, r.row_key, r.measure): r.value for r in stored_report_pack(spark, odd_root).collect()}
    assert len({report for report, _, _ in pack}) == 22
    facts = stored_star_view(spark, odd_root)
    for r in reports.region_monthly(facts).collect():
        key = f"{r.year_month}|{r.region_name}"
        assert pack["region_monthly", key, "total_cost_gbp"] == float(r.total_cost_gbp)
        assert pack["region_monthly", key, "year"] == r.year
    by_sql = spark.sql("""SELECT d.year, SUM(p.items) AS items FROM prescriptions p JOIN dates d ON p.date_id = d.date_id
                          JOIN regions r ON p.region_id = r.region_id JOIN drugs g ON p.drug_id = g.drug_id GROUP BY d.year""")
    for r in by_sql.collect():
        assert pack["annual_totals", str(r.year), "total_items"] == r["items"]
    months = spark.sql("SELECT COUNT(*) FROM forecast WHERE is_forecast").first()[0]
    assert pack["forecast_summary", "", "forecast_months"] == months

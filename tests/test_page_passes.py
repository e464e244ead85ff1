"""Jobs on many kinds of parsed pages read only the kinds they need."""

from turfstat.plans import scouting


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def page_scans(df):
    return [line for line in plan(df).splitlines() if "FileScan" in line and "tables#" in line]


def of_one_kind(scan):
    return "kind#" in scan.split("PartitionFilters: ")[1].split("]")[0]


def test_scouting_reads_each_kind_from_its_own_pages(spark, sf0001):
    scans = page_scans(scouting.scouting_report(spark, sf0001))
    assert scans and all(map(of_one_kind, scans))

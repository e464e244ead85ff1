"""Reports on the newest page pass over unusable pages, but not over empty ones."""

import re
import tempfile

from pyspark.sql import functions as F
from turfstat.sources.landed import read_table, stat_pages


def test_bodies_are_scanned_once(spark, data_root):
    """Copies that landed twice drop out in the one scan of the bodies, which the kind filter reaches."""
    assert read_table(spark, f"{data_root}/odd", "stat_pages").groupBy("doc_id").count().where("count > 1").count()
    rows = stat_pages(spark, f"{data_root}/odd").where(F.col("kind") == "stats").select("doc_id", "html")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "html:string" in line]
    assert len(scans) == 1 and "EqualTo(kind,stats)" in scans[0]

"""Player names of all datasets are found in one pass over the pages."""

from functools import reduce

from turfstat.plans import crosssource
from turfstat.plans.site import dataset_rows
from turfstat.plans.specs import PLAYER_SPECS
from turfstat.sources.landed import SCOPE


def test_names_take_one_pass(spark, sf0001):
    names = crosssource.site_names(crosssource.SiteData(spark, sf0001))
    assert names._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    site = crosssource.SiteData(spark, sf0001, materialize=True)
    rows = reduce(lambda a, b: a.union(b), (dataset_rows(site.parsed(s.kind), s).select(*SCOPE, "Player") for s in PLAYER_SPECS))
    found = names.select(*SCOPE, "name").collect()
    assert len(found) == len(set(found)) and set(found) == set(rows.collect())

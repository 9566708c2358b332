"""Physical plan shape of the flagship summary: JVM-only, two exchanges,
pruned scan."""

import re

from tickstream.plans import summary_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_summary_plan(spark, sf001):
    plan = _plan(summary_jobs.symbol_summary(spark, sf001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    # one exchange by record identity (deduplication), one by symbol (summary)
    assert plan.count("Exchange") == 2, plan
    assert "SortAggregate" not in plan
    # the scan reads only the columns the summary needs
    scan_line = next(line for line in plan.split("\n") if "FileScan" in line)
    columns = re.search(r"\[([^\]]*)\]", scan_line).group(1)
    assert "key#" not in columns and "timestampType#" not in columns

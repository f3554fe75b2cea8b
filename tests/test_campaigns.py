"""Mailings and cohorts against plain Python on the report lines."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

from visitlake.plans import reports


def test_campaigns_and_cohorts(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = f"{data_root}/{folder}"
        rows = reports.visits(spark, d).collect()
        sent = defaultdict(list)
        months = defaultdict(set)
        for r in rows:
            if r.fecha_envio:
                sent[r.fecha_envio].append(r)
            if r.email is not None and r.fecha_open:
                months[r.email].add(r.fecha_open.year * 12 + r.fecha_open.month - 1)
        want = {}
        for day, own in sent.items():
            gaps = [(r.fecha_open - day).total_seconds() / 60 for r in own if r.fecha_open]
            clicks = sum(r.fecha_click is not None for r in own)
            want[day] = (len(own), len(gaps), clicks, sum(r.jk == "HARD" for r in own), sum(r.baja == "SI" for r in own),
                         len(gaps) / len(own), clicks / len(own), median(gaps) if gaps else None)
        assert {r[0]: tuple(r)[1:] for r in reports.campaign_performance(spark, d).collect()} == want

        came = Counter((min(m), x - min(m)) for m in months.values() for x in m)
        want = {(dt.date(c // 12, c % 12 + 1, 1), after): (n, came[c, 0], n / came[c, 0]) for (c, after), n in came.items()}
        assert {tuple(r)[:2]: tuple(r)[2:] for r in reports.visitor_cohorts(spark, d).collect()} == want

"""Revisions of streamed lists equal a plain replay of the logs, however the stream is cut."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby

import pytest

from comparing import data_dir, spark_rows
from shelfrank import schemas
from shelfrank.functions.events import TOP_CTR, TOP_PRODUCT
from shelfrank.sources.tables import Inputs
from shelfrank.streaming import revisions


def replay(model, rows, k=20):
    """Revisions of one model's lists by ranking all counts anew after every arrival."""
    feeds = {}
    for adv, product, kind, date, at in rows:
        for i in range(1, 8):
            feeds.setdefault((adv, date + dt.timedelta(i)), []).append((at, product, kind))
    out = set()
    for (adv, date), events in feeds.items():
        due = dt.datetime.combine(date, dt.time(1, 45))
        shown, clicked, published, revised = Counter(), Counter(), None, []

        def best():
            score = {p: n if model == TOP_PRODUCT else clicked[p] / n for p, n in shown.items()}
            return sorted(score, key=lambda p: (-score[p], p))[:k]

        before = []
        for at, arrival in groupby(sorted(events), key=lambda e: max(e[0], due - dt.timedelta(microseconds=1))):
            for _, product, kind in arrival:
                (clicked if kind == "click" else shown)[product] += 1
            now = best()
            if published is None:
                published = max(at, due) if now else None
            elif now != before:
                revised.append(at)
            before = now
        if published:
            out.add((model, adv, date, published, len(revised), tuple(revised)))
    return out


def expected(views, ads, active, k=20):
    countable = lambda rows: [r for r in rows if r[0] in active and r[1] is not None and r[3] is not None]
    ads = [r for r in ads if r[2] in ("impression", "click")]
    return replay(TOP_PRODUCT, countable(views), k) | replay(TOP_CTR, countable(ads), k)


def found(df):
    rows = spark_rows(df)
    assert len(rows) == len({r[:3] for r in rows})
    return {(*r[:5], tuple(r[5])) for r in rows}


def test_sample_logs(spark):
    d = data_dir("sf0.001")
    i = Inputs(spark, d)
    views = [(r.advertiser_id, r.product_id, None, r.date, r.received_at) for r in i.product_views().collect()]
    ads = [(r.advertiser_id, r.product_id, r.type, r.date, r.received_at) for r in i.ads_views().collect()]
    active = {r.advertiser_id for r in i.advertiser_ids().collect()} - {None}
    assert found(revisions.stream_late_list_revisions_job(spark, d)) == expected(views, ads, active)


@pytest.fixture(scope="module")
def events():
    """Made-up events in order of arrival; several arrive at the same instant, many late."""
    rng, start = random.Random(7), dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(900):
        happened = start + dt.timedelta(hours=rng.randrange(240))
        at = happened + dt.timedelta(hours=rng.choice([0, 0, 1, 30, 26 * rng.randrange(9)]))
        kind = rng.choice(["impression", "impression", "click", "Click"])
        rows.append((rng.choice("ABX"), f"p{rng.randrange(8)}", kind, happened.date(), at))
    rows.append(("A", "p1", "impression", dt.date(2026, 5, 1), dt.datetime(2026, 5, 2, 1, 45)))  # just at publication
    rows.append(("B", "p1", "click", dt.date(2026, 5, 1), dt.datetime(2026, 5, 3)))  # a click alone fills no list
    return sorted(rows, key=lambda r: r[4])


@pytest.mark.parametrize("parts, runs", [(1, 1), (5, 1), (6, 3)])
def test_any_cut_and_restart_gives_the_same_rows(spark, tmp_path, events, parts, runs):
    active = spark.createDataFrame([("A",), ("B",)], schemas.ADVERTISER_IDS)
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    step = -(-len(events) // parts)
    for part in range(parts):
        some = events[part * step : (part + 1) * step]  # cuts arrivals in two as well
        views = spark.createDataFrame([(a, p, d, at) for a, p, _, d, at in some], schemas.PRODUCT_VIEWS)
        ads = spark.createDataFrame([(a, p, t, d, at) for a, p, t, d, at in some], schemas.ADS_VIEWS)
        for name, rows in (("product_views", views), ("ads_views", ads)):
            rows.toPandas().to_parquet(feed / f"{name}_{part}.parquet", coerce_timestamps="us")
        if (part + 1) % (parts // runs) == 0:
            result = revisions.list_revisions(spark, str(feed), active, out, max_files=1, k=3)
    views = [(a, p, None, d, at) for a, p, _, d, at in events]
    assert found(result) == expected(views, events, {"A", "B"}, k=3)
    assert sum(r[4] for r in found(result)) > 20

"""How often, and by which arrivals, each streamed top list is revised after it is published.

The lists are those of the streaming top-list jobs: both rules, over the seven days before a
recommendation date.  A list is published when its daily run starts, from the rows received
until then, or by the later arrival that first fills it.  After that, every arrival that changes
the list is a revision.  Rows of one log received at the same instant are one arrival.

Each (model, advertiser, date) keeps its counts, its latest arrival and its revisions as keyed
streaming state.  Rows received before publication are only counted.  Later ones are few; they
are put in order of arrival and followed one by one.  The latest arrival stays open until a
later one comes, as the next batch may bring more of its rows.  So the result doesn't depend on
how the stream is cut into batches.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Iterator
from heapq import nsmallest

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructType, TimestampType

from shelfrank import schemas
from shelfrank.functions.dates import RUN_START_SECONDS, SECONDS_PER_DAY
from shelfrank.functions.events import TOP_CTR, TOP_PRODUCT, is_click, is_impression
from shelfrank.operators.active import active_side, keep_active
from shelfrank.operators.scoring import countable
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs
from shelfrank.streaming.tables import log_stream, read_latest, run_to_end, write_batch

LIST_KEY = ["model", "advertiser_id", "date"]

# Instants are microseconds since 1970 in the state and its results.
STATE = (
    "shown map<string,bigint>, clicked map<string,bigint>, published_at bigint, revised_at array<bigint>, "
    "open_at bigint, open_shown map<string,bigint>, open_clicked map<string,bigint>"
)
CHANGED = "model string, advertiser_id string, date date, published_at bigint, revised_at array<bigint>"
REVISIONS = StructType().add("model", "string").add("advertiser_id", "string").add("date", "date").add(
    "published_at", "timestamp").add("revisions", "long").add("revised_at", ArrayType(TimestampType()))

# Keyed state of this kind needs this state store.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class TopList:
    """A list's counts and its best products under one rule, with the arrivals that changed them."""

    def __init__(self, model: str, due: int, k: int, shown: dict[str, int], clicked: dict[str, int],
                 published_at: int | None, revised_at: list[int]):
        self.model, self.due, self.k = model, due, k
        self.shown, self.clicked = shown, clicked
        self.published_at, self.revised_at = published_at, revised_at
        self.best = self._best()

    def _place(self, product: str) -> tuple[float, str]:
        shown = self.shown[product]
        return -(shown if self.model == TOP_PRODUCT else self.clicked.get(product, 0) / shown), product

    def _best(self) -> list[tuple[float, str]]:
        return nsmallest(self.k, map(self._place, self.shown))

    def count(self, shown: dict[str, int], clicked: dict[str, int]) -> None:
        for counts, added in ((self.shown, shown), (self.clicked, clicked)):
            for product, n in added.items():
                counts[product] = counts.get(product, 0) + n

    def publish(self) -> None:
        """Take the list as it stands when its run starts."""
        self.best = self._best()
        self.published_at = self.due if self.best else None

    def arrive(self, at: int, shown: dict[str, int], clicked: dict[str, int]) -> None:
        """Count the rows of one arrival after publication."""
        self.count(shown, clicked)
        before, self.best = self.best, self._best()
        if self.published_at is None:
            self.published_at = at if self.best else None
        elif [product for _, product in before] != [product for _, product in self.best]:
            self.revised_at.append(at)


class FollowLists(StatefulProcessor):
    """Keeps each list's :class:`TopList` up to date and emits its revisions whenever rows arrive."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("list", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        model, advertiser, date = key
        due = ((date - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY + RUN_START_SECONDS) * 1_000_000
        early = {"shown": defaultdict(int), "clicked": defaultdict(int)}
        late = defaultdict(lambda: {"shown": defaultdict(int), "clicked": defaultdict(int)})
        for row in rows:
            counts = early if row.arrived < due else late[row.arrived]
            counts["clicked" if row.click else "shown"][row.product_id] += 1

        shown, clicked, published_at, revised_at, open_at = {}, {}, None, [], None
        if self.state.exists():
            stored = self.state.get()
            shown, clicked, published_at, revised_at, open_at = (
                dict(stored[0]), dict(stored[1]), stored[2], list(stored[3]), stored[4])
            if open_at is not None:
                for name, counts in (("shown", stored[5]), ("clicked", stored[6])):
                    for product, n in counts.items():
                        late[open_at][name][product] += n
        for name, counts in (("shown", shown), ("clicked", clicked)):
            for product, n in early[name].items():
                counts[product] = counts.get(product, 0) + n
        top = TopList(model, due, self.k, shown, clicked, published_at, revised_at)
        if published_at is None or published_at == due:
            top.publish()

        arrivals = sorted(late)
        for at in arrivals[:-1]:
            top.arrive(at, **late[at])
        last = arrivals[-1] if arrivals else None
        still_open = late[last] if arrivals else {"shown": {}, "clicked": {}}
        self.state.update((dict(top.shown), dict(top.clicked), top.published_at, list(top.revised_at), last,
                           dict(still_open["shown"]), dict(still_open["clicked"])))
        if arrivals:
            top.arrive(last, **still_open)
        if top.published_at is not None:
            yield Row(model=model, advertiser_id=advertiser, date=date, published_at=top.published_at,
                      revised_at=top.revised_at)

    def close(self) -> None:
        pass


def _events(spark: SparkSession, folder: str, advertiser_ids: DataFrame, max_files: int | None) -> DataFrame:
    """One row per counted event and recommendation date that it feeds."""
    views = log_stream(spark, folder, "product_views", schemas.PRODUCT_VIEWS, max_files).withColumns(
        {"model": F.lit(TOP_PRODUCT), "click": F.lit(False)}
    )
    ads = log_stream(spark, folder, "ads_views", schemas.ADS_VIEWS, max_files).where(is_impression() | is_click())
    ads = ads.withColumns({"model": F.lit(TOP_CTR), "click": is_click()}).drop("type")
    return keep_active(countable(views.unionByName(ads)), active_side(advertiser_ids)).select(
        "model", "advertiser_id", "product_id", "click", F.unix_micros("received_at").alias("arrived"),
        F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", 7))).alias("date"),
    )


def list_revisions(spark: SparkSession, folder: str, advertiser_ids: DataFrame, out_root: str,
                   max_files: int | None = None, k: int = 20) -> DataFrame:
    """Follow both logs in ``folder`` to their end and return each list's publication and revisions.

    Columns: ``model``, ``advertiser_id``, ``date``, ``published_at``, ``revisions`` and ``revised_at``, for
    lists that are not empty.  Files must come in order of arrival.  Started again with the same ``out_root``,
    the job goes on where it stopped.
    """
    table = f"{out_root}/revisions"

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({
            "published_at": F.timestamp_micros("published_at"),
            "revisions": F.size("revised_at").cast("long"),
            "revised_at": F.transform("revised_at", F.timestamp_micros),
        })
        write_batch(rows, table, batch_id, REVISIONS, LIST_KEY)

    changed = _events(spark, folder, advertiser_ids, max_files).groupBy(*LIST_KEY).transformWithState(
        FollowLists(k), CHANGED, "update", "none"
    )
    writer = changed.writeStream.outputMode("update").trigger(availableNow=True).foreachBatch(keep).option(
        "checkpointLocation", f"{out_root}/_checkpoints/revisions"
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    run_to_end(query)
    return read_latest(spark, table, REVISIONS, LIST_KEY)


def stream_late_list_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_revisions(spark, data_dir, Inputs(spark, data_dir).advertiser_ids(),
                          run_folder(spark, "stream-revisions"))

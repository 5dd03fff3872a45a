"""The producer side of the feed: positions, pages and keyed messages.

A feed position is the pair (``created_at``, ``transaction_id``), compared
first by time, then by id in code-point order. Rows inserted together share a
time, so the id breaks ties and a page never ends halfway through a time.
Copies of a row share a position; a page that reaches its limit inside such a
group takes the rest of the group too, so copies are never split.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.calendar import wall_clock
from cardlake.operators.clean import KNOWN_USER_COLUMNS, join_known_users
from cardlake.operators.reports import known_among
from cardlake.schemas import TRANSACTIONS_SCHEMA
from cardlake.session import shared_root
from cardlake.sources import batches
from cardlake.sources.topic import TOPIC, FileTopic, KafkaTopic, kafka_publish_options

PAGE_LIMIT = 500

# Consecutive partitions whose transfer tables are chained together on an
# executor; the driver then chains one table per block of partitions.
BLOCK = 64

TRANSFER_SCHEMA = "pid int, exit_u array<long>, closed array<long>"

# The paging functions run inside Python workers; shipping this module's code
# with them means executors need no separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def position() -> Column:
    return F.struct(F.col("created_at").alias("created_at"), F.col("transaction_id").alias("transaction_id"))


def feed_cursor(tx: DataFrame) -> DataFrame:
    """The latest position over all rows; both columns NULL for an empty table
    (start from the beginning)."""
    return tx.agg(F.max(position()).alias("p")).select(
        F.col("p.created_at").alias("cursor_created_at"),
        F.col("p.transaction_id").alias("cursor_transaction_id"),
    )


def after(created_at: dt.datetime | None, transaction_id: str | None) -> Column:
    """Rows strictly after the given position; every row when there is none.

    Written on bare columns so that the time bound reaches the Parquet scan.
    """
    if created_at is None:
        return F.lit(True)
    at = wall_clock(created_at)
    tid = F.lit(transaction_id if transaction_id is not None else "")
    return (F.col("created_at") > at) | ((F.col("created_at") == at) & (F.col("transaction_id") > tid))


def feed_candidates(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Known-user transactions in the feed's column layout."""
    return join_known_users(tx, users, ["username", "country"]).select(*KNOWN_USER_COLUMNS)


def feed_extract_page(
    tx: DataFrame,
    users: DataFrame,
    created_at: dt.datetime | None,
    transaction_id: str | None,
    limit: int = PAGE_LIMIT,
    overfetch: int = 2,
) -> DataFrame:
    """The next page after a position: the ``limit`` earliest candidates plus
    any further copies sharing the last one's position, oldest first.

    A distributed top-k takes the earliest ``limit * overfetch`` rows after the
    position (each task keeps only its own earliest rows), and only those are
    checked against users, growing the fetch until ``limit`` known rows are
    found or the table is exhausted. The page's last position (one value)
    then bounds a filtered read of exactly the page's rows, copies included.
    """
    later = tx.where(after(created_at, transaction_id))
    order = [F.asc("created_at"), F.asc("transaction_id")]
    k = max(limit * overfetch, limit)
    while True:
        top = later.orderBy(*order).limit(k)
        found, fetched = known_among(top, users)
        if found >= limit or fetched < k:
            break
        k *= 4
    known = feed_candidates(top, users)
    last = known.select(position().alias("p")).orderBy("p").limit(limit).agg(F.max("p")).first()[0]
    if last is None:
        return feed_candidates(later.limit(0), users)
    last_at, last_id = last["created_at"], last["transaction_id"]
    upto = (F.col("created_at") < wall_clock(last_at)) | (
        (F.col("created_at") == wall_clock(last_at)) & (F.col("transaction_id") <= F.lit(last_id))
    )
    return feed_candidates(later.where(upto), users).orderBy(*order)


# Paging through the whole feed ------------------------------------------------------


def _next_boundaries(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For positions with ``counts`` rows each, the page state after a page that
    closes at each position: ``nxt[j]`` is the position closing the page that
    starts right after ``j`` (``m`` when none does), from cumulative counts."""
    cum = np.cumsum(counts)
    # A page starting at position j+1 closes at the first k with cum[k] - cum[j] >= limit.
    nxt = np.searchsorted(cum, cum + limit, side="left")
    return cum, nxt


def _transfer_table(counts: np.ndarray, limit: int) -> pd.DataFrame:
    """For every entry state u (rows already in the open page), the exit state
    and the number of pages closed within this partition."""
    m = len(counts)
    u = np.arange(limit, dtype=np.int64)
    if m == 0:
        return pd.DataFrame({"u": u, "exit_u": u, "closed": np.zeros(limit, dtype=np.int64)})
    cum, nxt = _next_boundaries(counts, limit)
    total = int(cum[-1])
    # closed_from[j] / tail[j]: pages closed and open rows left when a page
    # closes at j. Each position points to the position closing the next page
    # (m when none does); pointer doubling counts the chain and finds its end
    # in log(m) array steps.
    pointer = np.append(np.minimum(nxt, m), m)
    chain = np.append(np.ones(m, dtype=np.int64), 0)
    last = np.append(np.arange(m, dtype=np.int64), m)
    while np.any(pointer[:m] < m):
        live = pointer < m
        chain = chain + np.where(live, chain[pointer], 0)
        last = np.where(live, last[pointer], last)
        pointer = np.where(live, pointer[pointer], pointer)
    closed_from = chain[:m]
    tail = total - cum[last[:m]]
    first = np.searchsorted(cum, limit - u, side="left")
    has = first < m
    firsts = np.minimum(first, m - 1)
    exit_u = np.where(has, tail[firsts], u + total)
    closed = np.where(has, closed_from[firsts], 0)
    return pd.DataFrame({"u": u, "exit_u": exit_u, "closed": closed})


def _compose(exits: list[np.ndarray], closes: list[np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Chain consecutive partitions' transfer tables into one: for each entry
    state, the exit state and pages closed after all of them."""
    state = np.arange(limit, dtype=np.int64)
    closed = np.zeros(limit, dtype=np.int64)
    for exit_u, closed_u in zip(exits, closes):
        exit_u = np.asarray(exit_u, dtype=np.int64)
        closed += np.asarray(closed_u, dtype=np.int64)[state]
        state = exit_u[state]
    return state, closed


def _page_numbers(counts: np.ndarray, limit: int, entry_u: int, entry_page: int) -> np.ndarray:
    """Page number of each position given the state entering the partition."""
    m = len(counts)
    pages = np.empty(m, dtype=np.int64)
    if m == 0:
        return pages
    cum, nxt = _next_boundaries(counts, limit)
    boundaries = []
    j = int(np.searchsorted(cum, limit - entry_u, side="left"))
    while j < m:
        boundaries.append(j)
        j = int(nxt[j])
    # Positions after b boundaries (strictly before them) belong to page entry_page + b + 1.
    before = np.searchsorted(np.asarray(boundaries, dtype=np.int64), np.arange(m), side="left")
    pages[:] = entry_page + before + 1
    return pages


def feed_drain(tx: DataFrame, users: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Every known-user row with its page number, paging from the beginning.

    Equivalent to calling ``feed_extract_page`` repeatedly, each page starting
    after the previous page's last position, but computed in one distributed
    pass (see ``assign_pages``).
    """
    return assign_pages(feed_candidates(tx, users), limit).select(
        F.col("page").cast("int").alias("page"), *KNOWN_USER_COLUMNS
    )


def assign_pages(
    rows: DataFrame, limit: int = PAGE_LIMIT, first_page: int = 1, block: int = BLOCK, each_copy: bool = True
) -> DataFrame:
    """Add ``page`` to rows with positions, paging greedily in position order:
    ``limit`` rows per page plus the rest of the last position's copies.

    Without ``each_copy``, returns one row per position instead: ``created_at,
    transaction_id, n, page``, with ``n`` the rows that share it. That is enough to find
    where pages end, and the rows need not be joined.

    1. rows are counted per position and the positions range-partitioned in
       order (checkpointed, so the layout is fixed);
    2. each partition summarises itself as a transfer table: for each possible
       number of rows already in the open page on entry, the number on exit and
       the pages it closes (``limit`` entries, independent of its size);
    3. tables of consecutive partitions are chained in blocks of ``BLOCK`` on
       executors; the driver chains one table per block, and each block then
       hands its partitions their entry states (one small row per partition);
    4. each partition numbers its positions and the rows join back by position.

    Steps 2 and 4 take a partition's positions in order, some thousand at a time, so
    their memory doesn't grow with the partition.
    """
    spark = rows.sparkSession
    shared_root(spark)
    positions = (
        rows.groupBy("created_at", "transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("created_at", "transaction_id")
        .sortWithinPartitions("created_at", "transaction_id")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = None
        exit_u, closed = _compose([], [], limit)
        for part in batches:
            if len(part):
                pid = int(part["_pid"].iloc[0])
                table = _transfer_table(part["n"].to_numpy(dtype=np.int64), limit)
                exit_u, closed = _compose([exit_u, table["exit_u"]], [closed, table["closed"]], limit)
        if pid is not None:
            yield pd.DataFrame({"pid": [pid], "exit_u": [exit_u], "closed": [closed]})

    tables = (
        positions.select("_pid", "n").mapInPandas(summarise, TRANSFER_SCHEMA)
        .withColumn("block", (F.col("pid") / F.lit(block)).cast("long"))
        .checkpoint(eager=True)
    )

    def compose_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pid")
        exit_u, closed = _compose(list(group["exit_u"]), list(group["closed"]), limit)
        return pd.DataFrame({"block": [int(group["block"].iloc[0])], "exit_u": [exit_u], "closed": [closed]})

    block_tables = (
        tables.groupBy("block").applyInPandas(compose_block, "block long, exit_u array<long>, closed array<long>")
    ).collect()
    block_entries: dict[int, tuple[int, int]] = {}
    state, page = 0, first_page - 1
    for r in sorted(block_tables, key=lambda r: r["block"]):
        block_entries[r["block"]] = (state, page)
        state, page = int(r["exit_u"][state]), page + int(r["closed"][state])

    def expand_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pid")
        state, page = block_entries[int(group["block"].iloc[0])]
        pids, states, pages = [], [], []
        for pid, exit_u, closed in zip(group["pid"], group["exit_u"], group["closed"]):
            pids.append(int(pid))
            states.append(state)
            pages.append(page)
            state, page = int(exit_u[state]), page + int(closed[state])
        return pd.DataFrame({"pid": pids, "entry_u": states, "entry_page": pages})

    entries = {
        r["pid"]: (r["entry_u"], r["entry_page"])
        for r in tables.groupBy("block")
        .applyInPandas(expand_block, "pid int, entry_u long, entry_page long")
        .collect()
    }

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for part in batches:
            if len(part):
                state, page = entries[int(part["_pid"].iloc[0])] if state is None else (state, page)
                counts = part["n"].to_numpy(dtype=np.int64)
                yield part.drop(columns="_pid").assign(page=_page_numbers(counts, limit, state, page))
                table = _transfer_table(counts, limit)
                state, page = int(table["exit_u"][state]), page + int(table["closed"][state])

    numbered = positions.mapInPandas(number, "created_at timestamp_ntz, transaction_id string, n long, page long")
    return rows.join(numbered.drop("n"), ["created_at", "transaction_id"]) if each_copy else numbered


# Messages -------------------------------------------------------------------------


def message_time_text(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus a point and the fraction without trailing
    zeros when the fraction is not zero."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def encode_events(rows: DataFrame) -> DataFrame:
    """Keyed messages: the id as UTF-8 key and the eleven-field JSON value, with
    NULLs written as JSON null."""
    fields = [
        F.col("transaction_id"),
        F.col("user_id"),
        F.col("username"),
        F.col("country"),
        F.col("amount"),
        F.col("currency"),
        F.col("category"),
        F.col("merchant"),
        F.col("status"),
        F.col("is_fraud"),
        message_time_text("created_at").alias("created_at"),
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(F.col("transaction_id").cast("binary").alias("key"), value.cast("binary").alias("value"))


# Publishing ---------------------------------------------------------------------


def _publish_batch(messages: DataFrame, sink: KafkaTopic | FileTopic, batch_id: int) -> None:
    if isinstance(sink, KafkaTopic):
        opts = kafka_publish_options(sink.bootstrap_servers, sink.topic) | sink.options
        messages.write.format("kafka").options(**opts).save()
    else:
        batches.write_batch(messages, sink.path, batch_id)


def read_waiting(spark: SparkSession, state_root: str, before: int) -> DataFrame:
    """Transactions that wait for their user before step ``before``: those left by the
    last retry, and those set aside since."""
    base = batches.latest_step(spark, f"{state_root}/waiting", before)
    since = base[0] if base else 0
    added = batches.committed_batches(spark, f"{state_root}/unmatched")
    paths = [path for step, path in added.items() if since <= step < before] + ([base[1]] if base else [])
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TRANSACTIONS_SCHEMA)


def _retry_waiting(spark: SparkSession, users: DataFrame, sink: KafkaTopic | FileTopic, state_root: str, step: int) -> None:
    """Publishes waiting transactions whose user is known by now, and keeps the others.

    Done again for the same step, a file topic's attempt is replaced, so it starts from
    what waited before the step; messages in Kafka stay, so there it goes on from what the
    last attempt left.
    """
    rows = read_waiting(spark, state_root, step + isinstance(sink, KafkaTopic))
    known = encode_events(feed_candidates(rows, users)).select(F.lit(_topic_name(sink)).alias("topic"), "key", "value")
    _publish_batch(known, sink, step)
    batches.write_batch(rows.join(users.select("user_id"), "user_id", "left_anti").select(*rows.columns), f"{state_root}/waiting", step)


def _topic_name(sink: KafkaTopic | FileTopic) -> str:
    return sink.topic if isinstance(sink, KafkaTopic) else TOPIC


def publish_transaction_feed(
    spark: SparkSession,
    tx_folder: str,
    users: DataFrame | Callable[[], DataFrame],
    sink: KafkaTopic | FileTopic,
    state_root: str,
    tx_glob: str | None = None,
    available_now: bool = True,
    interval: str = "5 seconds",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
    page_limit: int | None = PAGE_LIMIT,
    retry_every: int = 100,
):
    """The producer job: publish every transaction once, as soon as its user is known.

    The transactions table is read as a file stream with its explicit schema,
    so progress is kept by file in the checkpoint: rows that arrive later with
    an older ``created_at`` are still published, and a restart resumes after
    the last committed micro-batch. Each micro-batch joins the users table,
    encodes its messages and publishes them as one unit. Give ``users`` as a
    function to have the table read anew each time.

    Transactions without a known user wait. They are tried again at each start and
    after every ``retry_every`` micro-batches; in between, a micro-batch only adds its
    own to those that wait.

    Each batch is split into pages of ``page_limit`` rows in position
    order (copies of a position never split), numbered on from the previous
    batch's last page, and the end position of every page is stored beside the
    batch. With a file sink a replayed micro-batch writes a new attempt and readers
    keep one attempt per batch, so nothing lands twice. With Kafka the producer waits
    for all replicas and retries; a batch whose end was stored isn't sent again, but a
    stop between sending and storing it repeats that batch.
    """
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if tx_glob:
        reader = reader.option("pathGlobFilter", tx_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    read_users = users if callable(users) else lambda: users
    pages_location = f"{state_root}/positions"

    # Batch b is step 2b + 1, and step 2b retries what waits before it.
    def handle(batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id + 1
        if isinstance(sink, KafkaTopic) and step in batches.committed_batches(spark, pages_location):
            return
        known_users = read_users()
        if batch_id and batch_id % retry_every == 0:
            _retry_waiting(spark, known_users, sink, state_root, step - 1)
        rows = feed_candidates(batch, known_users).persist()
        try:
            before = batches.latest_batch(spark, pages_location, before=step)
            last_page = 0
            if before is not None:
                last_page = spark.read.schema(PAGE_POSITION_SCHEMA).parquet(before).agg(F.max("page")).first()[0] or 0
            paged = assign_pages(rows, page_limit, first_page=last_page + 1, each_copy=False) if page_limit else rows.withColumn(
                "page", F.lit(last_page + 1).cast("bigint")
            )
            messages = encode_events(rows).select(F.lit(_topic_name(sink)).alias("topic"), "key", "value")
            _publish_batch(messages, sink, step)
            unmatched = batch.join(known_users.select("user_id"), "user_id", "left_anti").select(*batch.columns)
            batches.write_batch(unmatched, f"{state_root}/unmatched", step)
            ends = paged.groupBy("page").agg(F.max(position()).alias("p")).select(
                "page",
                F.col("p.created_at").alias("cursor_created_at"),
                F.col("p.transaction_id").alias("cursor_transaction_id"),
            )
            batches.write_batch(ends, pages_location, step)
        finally:
            rows.unpersist()

    last = batches.latest_step(spark, pages_location)
    if last:
        _retry_waiting(spark, read_users(), sink, state_root, last[0] + 1)
    writer = reader.parquet(tx_folder).writeStream.option("checkpointLocation", f"{state_root}/_checkpoint").foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


PAGE_POSITION_SCHEMA = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("cursor_created_at", T.TimestampNTZType()),
        T.StructField("cursor_transaction_id", T.StringType()),
    ]
)


def read_page_positions(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored end position of every published page."""
    return batches.read_batches(spark, f"{state_root}/positions", PAGE_POSITION_SCHEMA)


def read_published(spark: SparkSession, sink: FileTopic) -> DataFrame:
    """Messages a file sink holds, one committed attempt per micro-batch."""
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    return batches.read_batches(spark, sink.path, schema)


# DuckDB statements stating the cursor and the example page, over the tables
# registered as views under their own names.

FEED_CURSOR_SQL = """
SELECT max(created_at) AS cursor_created_at,
       max(transaction_id) FILTER (WHERE created_at = (SELECT max(created_at) FROM pay_transactions))
         AS cursor_transaction_id
FROM pay_transactions
"""

FEED_EXTRACT_PAGE_SQL = """
WITH c AS (
  SELECT t.transaction_id, t.user_id, u.username, u.country, t.amount, t.currency, t.category,
         t.merchant, t.status, t.is_fraud, t.created_at
  FROM pay_transactions t JOIN pay_users u ON t.user_id = u.user_id
  WHERE t.created_at > TIMESTAMP '2026-02-15 12:00:00'
     OR (t.created_at = TIMESTAMP '2026-02-15 12:00:00' AND t.transaction_id > '')),
top AS (SELECT created_at, transaction_id FROM c ORDER BY created_at, transaction_id LIMIT 500),
last AS (SELECT created_at, transaction_id FROM top ORDER BY created_at DESC, transaction_id DESC LIMIT 1)
SELECT c.* FROM c, last
WHERE c.created_at < last.created_at
   OR (c.created_at = last.created_at AND c.transaction_id <= last.transaction_id)
ORDER BY c.created_at, c.transaction_id
"""

"""Keyed jobs whose state is a few typed columns per key.

Rows of one group of users or products and micro-batch are handled together, as arrays; the state carries what
earlier ones left.  It is checkpointed, so a stop and restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from ..session import ship_package, state_on_disk
from .jobs import USER_GROUPS

BOARD = ("update_seq bigint, sku string, price int, update_count bigint, min_price int, min_seq bigint, "
         "max_price int, max_seq bigint, avg_price double")
PRODUCT_GROUPS = 128


def _running_best(price: np.ndarray, seq: np.ndarray, starts: np.ndarray, best: np.ndarray,
                  best_seq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest price so far and the update that set it, after each update; the earliest of equal ones stays.

    ``starts`` are the places where the next product's updates begin, ``best`` and ``best_seq`` what was saved of it.
    """
    price, seq = np.insert(price, starts, best), np.insert(seq, starts, best_seq)
    is_saved = np.insert(np.zeros(len(price) - len(starts), bool), starts, True)
    product = np.cumsum(is_saved)
    lows = pd.Series(price).groupby(product).cummin().groupby(product).ffill().to_numpy()
    is_new = ~np.isnan(price) & ~(price >= np.concatenate([[np.nan], lows[:-1]]))
    at = np.maximum.accumulate(np.where(is_new | is_saved, np.arange(len(price)), 0))[~is_saved]
    return price[at], seq[at]


class PriceBoard(StatefulProcessor):
    """Lowest, highest and average price of a product, after every update.

    Products are handled many at a time, as a call of Python for every single one would take
    most of the time.  The state has a row for each product of a group.
    """

    SAVED = {"last_seq": 0, "updates": 0, "prices": 0, "total": 0, "low": np.nan, "low_seq": -1, "high": np.nan, "high_seq": -1}

    def init(self, handle) -> None:
        kinds = {name: "double" if isinstance(new, float) else "bigint" for name, new in self.SAVED.items()}
        self.state = handle.getValueState("board", ", ".join(["skus array<string>", *[f"{n} array<{k}>" for n, k in kinds.items()]]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        skus, *columns = self.state.get() if self.state.exists() else [[] for _ in range(len(self.SAVED) + 1)]
        kept = pd.DataFrame({name: np.array(values, np.float64 if isinstance(new, float) else np.int64)
                             for (name, new), values in zip(self.SAVED.items(), columns)}, index=pd.Index(skus, dtype=object))

        def saved(names, column: str) -> np.ndarray:
            at = kept.index.get_indexer(names)
            return np.append(kept[column].to_numpy(), self.SAVED[column])[at]  # -1, the last, for new products

        frame = pd.concat(list(rows)).drop_duplicates(["sku", "update_seq"]).sort_values(["sku", "update_seq"])
        is_known = frame["sku"].isin(kept.index).to_numpy()
        frame = frame[~is_known | (frame["update_seq"].to_numpy(np.int64) != saved(frame["sku"], "last_seq"))]
        if frame.empty:
            return
        product, names = pd.factorize(frame["sku"].astype(object))
        starts = np.flatnonzero(np.diff(product, prepend=-1))
        seq, price = frame["update_seq"].to_numpy(np.int64), frame["price"].to_numpy(np.float64)

        def running(values: np.ndarray, column: str) -> np.ndarray:
            sums = np.cumsum(values)
            return sums + (saved(names, column) - sums[starts] + values[starts])[product]

        is_priced = (~np.isnan(price)).astype(np.int64)
        counts, known = running(np.ones(len(seq), np.int64), "updates"), running(is_priced, "prices")
        totals = running(np.nan_to_num(price).astype(np.int64), "total")
        lows, low_seqs = _running_best(price, seq, starts, saved(names, "low"), saved(names, "low_seq"))
        highs, high_seqs = _running_best(-price, seq, starts, -saved(names, "high"), saved(names, "high_seq"))
        board = pd.DataFrame(dict(zip(self.SAVED, (seq, counts, known, totals, lows, low_seqs, -highs, high_seqs))))
        newest = board.iloc[np.append(starts[1:], len(seq)) - 1].set_axis(pd.Index(names, dtype=object))
        kept = pd.concat([kept[~kept.index.isin(names)], newest])
        self.state.update((kept.index.tolist(), *[kept[name].tolist() for name in self.SAVED]))
        whole = lambda values: pd.array(values, dtype="Int64")
        seqs = lambda values: pd.Series(whole(values)).mask(known == 0)
        yield pd.DataFrame({
            "update_seq": seq, "sku": names[product], "price": whole(price), "update_count": counts, "min_price": whole(lows),
            "min_seq": seqs(low_seqs), "max_price": whole(-highs), "max_seq": seqs(high_seqs),
            "avg_price": np.where(known > 0, totals / np.maximum(known, 1), np.nan)})


def start_price_board(updates: DataFrame, out: str, checkpoint: str,
                      sinks: tuple[str, ...] = ("alert-sink", "db-sink")) -> StreamingQuery:
    """One board row per stock update, in ``out/sink=<name>`` for every sink.

    ``updates`` come in order of ``update_seq``; within a micro-batch any order will do.  A
    redelivered update counts once if it comes next to its first copy.  Null prices count as
    updates only.  One write fills all sinks, and commits with the checkpoint.
    """
    ship_package(updates.sparkSession)
    board = updates.where("sku IS NOT NULL").select(
        "sku", "update_seq", "price", F.pmod(F.xxhash64("sku"), F.lit(PRODUCT_GROUPS)).alias("products")) \
        .groupBy("products").transformWithStateInPandas(PriceBoard(), BOARD, "Append", "None")
    rows = board.withColumn("sink", F.explode(F.array(*map(F.lit, sinks))))
    with state_on_disk(updates.sparkSession):
        return rows.writeStream.format("parquet").partitionBy("sink").option("checkpointLocation", checkpoint).start(out)


class CountWindows(StatefulProcessor):
    """Closes a user's window at every ``size``-th event.

    Users are handled many at a time, as a call of Python for every single user would take
    most of the time.  The state has, for each user of a group, the number of events so far
    and what the open window holds.
    """

    def __init__(self, size: int):
        self.size = size

    def init(self, handle) -> None:
        self.state = handle.getValueState("open", "users array<string>, seen array<bigint>, first_arrival array<bigint>, "
                                                  "total array<double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        users, seen, first, total = self.state.get() if self.state.exists() else ([], [], [], [])
        kept = pd.DataFrame({"seen": np.array(seen, np.int64), "first": np.array(first, np.int64), "total": np.array(total, np.float64)},
                            index=pd.Index(users, dtype=object))
        frame = pd.concat(list(rows)).sort_values(["arrival", "event_ms", "order_id"])
        events = frame.groupby("user_id")
        window = (frame["user_id"].map(kept["seen"]).fillna(0).astype("int64") + events.cumcount()) // self.size
        opened = kept[kept["seen"] % self.size > 0]
        parts = pd.concat([
            pd.DataFrame({"user_id": opened.index, "window_no": opened["seen"] // self.size, "n": opened["seen"] % self.size,
                          "arrival": opened["first"], "amount": opened["total"]}),
            pd.DataFrame({"user_id": frame["user_id"], "window_no": window, "n": 1, "arrival": frame["arrival"],
                          "amount": frame["amount"]})], ignore_index=True)
        groups = parts.groupby(["user_id", "window_no"])
        found = pd.DataFrame({"first_arrival": groups["arrival"].first(), "last_arrival": groups["arrival"].last(),
                              "total_amount": groups["amount"].sum(min_count=1), "n": groups["n"].sum()}).reset_index()
        is_full = found["n"] == self.size
        left = found[~is_full].set_index("user_id")
        counts = kept["seen"].add(events.size(), fill_value=0).astype("int64")
        self.state.update((counts.index.tolist(), counts.tolist(), left["first_arrival"].reindex(counts.index, fill_value=0).tolist(),
                           left["total_amount"].reindex(counts.index).tolist()))
        if is_full.any():
            yield found[is_full].drop(columns="n")


def start_count_windows(orders: DataFrame, out: str, checkpoint: str, size: int = 5) -> StreamingQuery:
    """Every ``size`` order events of a user, as they arrive, give one row, as soon as the last one is there.

    Copies (equal order and event time) count once, however late they come.  Within a
    micro-batch, arrival order is ``ingest_ts``, then event time, then order id.
    """
    ship_package(orders.sparkSession)
    events = orders.where("user_id IS NOT NULL").dropDuplicates(["order_id", "event_ms"]) \
        .select("user_id", "order_id", "event_ms", "amount", F.unix_micros("ingest_ts").alias("arrival"),
                F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"))
    windows = events.groupBy("users").transformWithStateInPandas(
        CountWindows(size), "user_id string, window_no bigint, first_arrival bigint, last_arrival bigint, total_amount double",
        "Append", "None")
    times = {c: F.timestamp_micros(c) for c in ("first_arrival", "last_arrival")}
    with state_on_disk(orders.sparkSession):
        return windows.withColumns(times).writeStream.format("parquet").option("checkpointLocation", checkpoint).start(out)


ATTEMPT = ["attempt_us", "client_ip", "device", "outcome"]
USER_ATTEMPT = ["user_id", *ATTEMPT]


class OutcomeRuns(StatefulProcessor):
    """Finds ``pattern`` in each user's attempts once the watermark has passed them.

    Users are handled many at a time, as in ``CountWindows``.  The state is the attempts that
    wait, and each user's last few before them, which may begin a run.
    """

    def __init__(self, pattern: list[str], within_us: int):
        self.pattern, self.within_us = pattern, within_us

    def init(self, handle) -> None:
        self.handle = handle
        attempt = "user_id string, attempt_us bigint, client_ip string, device string, outcome string"
        self.waiting = handle.getListState("waiting", attempt)
        self.before = handle.getListState("before", attempt)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows))
        self.waiting.appendList(_attempts(frame))
        self._wake_after(frame["attempt_us"].min())
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = pd.DataFrame(list(self.waiting.get()), columns=USER_ATTEMPT).drop_duplicates()
        is_final = waiting["attempt_us"] < passed
        final, left = waiting[is_final].sort_values(ATTEMPT, na_position="first"), waiting[~is_final]
        self._keep(self.waiting, left)
        if len(left):
            self._wake_after(left["attempt_us"].min())
        seen = pd.concat([pd.DataFrame(list(self.before.get()), columns=USER_ATTEMPT), final]) if self.before.exists() else final
        users = pd.factorize(seen["user_id"], use_na_sentinel=False)[0]
        by_user = np.argsort(users, kind="stable")
        seen, users = seen.iloc[by_user], users[by_user]
        context = len(self.pattern) - 1
        recent = seen.groupby(users).tail(context)
        recent = recent[recent["attempt_us"] > passed - self.within_us]
        self._keep(self.before, recent)
        if len(recent):
            # Forgets them when they can no longer begin a run.
            self._wake_after(recent["attempt_us"].max() + self.within_us)
        starts = len(seen) - context
        if len(final) and starts > 0:
            at, outcome = seen["attempt_us"].to_numpy(np.int64), seen["outcome"].to_numpy(object)
            found = (users[context:] == users[:starts]) & (at[context:] - at[:starts] < self.within_us)
            for i, step in enumerate(self.pattern):
                found &= outcome[i:i + starts] == step
            last = seen.iloc[context:][found]
            if len(last):
                yield pd.DataFrame({"user_id": last["user_id"].to_numpy(), "first_ts": at[:starts][found],
                                    "last_ts": last["attempt_us"].to_numpy(np.int64), "client_ip": last["client_ip"].to_numpy(),
                                    "device": last["device"].to_numpy()})

    def _wake_after(self, at_us: int) -> None:
        self.handle.registerTimer(int(at_us) // 1000 + 1)

    @staticmethod
    def _keep(state, frame: pd.DataFrame) -> None:
        if len(frame):
            state.put(_attempts(frame))
        else:
            state.clear()


def _attempts(frame: pd.DataFrame) -> list[tuple]:
    texts = frame[USER_ATTEMPT].drop(columns="attempt_us").astype(object)
    texts = texts.where(texts.notna(), None)
    return list(zip(texts["user_id"].tolist(), frame["attempt_us"].astype("int64").tolist(), *[texts[c].tolist() for c in ATTEMPT[1:]]))


def outcome_runs(attempts: DataFrame, pattern: list[str], within_us: int) -> DataFrame:
    """Runs of attempts with the outcomes of ``pattern``, from attempts that have a watermark on ``attempt_ts``."""
    if not pattern:
        raise ValueError("a pattern needs at least one outcome")
    ship_package(attempts.sparkSession)
    rows = attempts.select("user_id", "attempt_ts", F.unix_micros("attempt_ts").alias("attempt_us"), *ATTEMPT[1:],
                           F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"))
    runs = rows.groupBy("users").transformWithStateInPandas(
        OutcomeRuns(pattern, within_us), "user_id string, first_ts bigint, last_ts bigint, client_ip string, device string",
        "Append", "EventTime")
    return runs.withColumns({c: F.timestamp_micros(c) for c in ("first_ts", "last_ts")})

"""Account history maintained as state across micro-batches.

The state is a table of account digests. Each micro-batch reads and rewrites only the digests of its own accounts,
using partial aggregation before the shuffle so that a hot account's rows never all go to one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillwatch.operators import digests
from tillwatch.operators.features import (
    ACTIVITY_WINDOWS,
    RECEIVER,
    RECEIVER_HISTORY_FEATURES,
    SENDER,
    with_history_comparisons,
)
from tillwatch.operators.history import with_history
from tillwatch.schema import EVENT_ORDER
from tillwatch.session import run_concurrently
from tillwatch.sources.batches import BatchLog
from tillwatch.sources.scratch import cached
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.state import StateTable


class OutOfOrderError(RuntimeError):
    """Raised when a micro-batch contains rows that are not later than the stored history."""


class AccountStateStore:
    """Stores sender or receiver digests, with per-step detail for each account's latest ``steps`` active steps."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        account_col: str,
        steps: int = 0,
        order: Sequence[str] = EVENT_ORDER,
    ):
        self.account = account_col
        self.steps = steps
        self.order = order
        self.table = StateTable(
            spark, path, account_col, digests.entry_schema(account_col)
        )

    def start(self, transactions_df: DataFrame) -> None:
        """Initialize the state from transactions that precede the stream, unless it is already initialized."""
        self.table.start(
            self._digest(digests.to_entries(transactions_df, self.account))
        )

    def recall(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the digests of the accounts in ``batch_df`` as they were before this micro-batch."""
        return self.table.recall(batch_df, batch_id)

    @contextmanager
    def opening_for(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the cached prior state from :meth:`recall`. Raise unless every row is later than all of that state.

        A digest cannot reconstruct the state before its last row, so an out-of-order row would get incorrect history.
        """
        sort_key = struct(*self.order)
        with cached(self.recall(batch_df, batch_id)) as state_df:
            batch_start, history_end = (
                batch_df.agg(F.min(sort_key))
                .select("*", state_df.agg(F.max(sort_key)).scalar())
                .first()
            )
            if history_end is not None and batch_start <= history_end:
                raise OutOfOrderError(
                    f"increment {batch_id} starts at {batch_start}, but the history has reached {history_end}"
                )
            yield state_df

    def extend(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the digests in ``state_df`` merged with the micro-batch's rows."""
        return self._digest(
            state_df.unionByName(digests.to_entries(batch_df, self.account))
        )

    def _digest(self, entries_df: DataFrame) -> DataFrame:
        return digests.digest(entries_df, self.account, self.steps, self.order)


class SenderProfiles(StreamJob):
    """Maintains each sender's totals, last transaction and recent activity. Rows may arrive in any order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Sequence[int] = ACTIVITY_WINDOWS,
    ):
        super().__init__(spark, folder)
        self.windows = windows
        self._memory = AccountStateStore(
            spark, f"{folder}/digests", SENDER.account, max(windows)
        )
        schema = self._profile(self._memory.table.rows()).schema
        self._profiles = StateTable(spark, f"{folder}/profiles", SENDER.account, schema)

    def _profile(self, sender_digests_df: DataFrame) -> DataFrame:
        return digests.build_account_profiles(
            sender_digests_df, SENDER.account, self.windows
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._memory.extend(self._memory.recall(batch_df, batch_id), batch_df)
        ) as updated_df:
            self._memory.table.update(batch_id, updated_df)
            self._profiles.update(batch_id, self._profile(updated_df))

    def result(self) -> DataFrame:
        """Return one row per sender. Profiles never expire."""
        return self._profiles.rows()


class ReceiverHistory(StreamJob):
    """Enriches each row with its receiver's history as of arrival. Emitted rows are never updated.

    Micro-batches must arrive in ``row_id`` order. History follows arrival order, not event order, so the time
    since the previous row is negative for a late row.
    """

    _ARRIVAL_ORDER = ("row_id",)
    _SCHEMA = (
        "row_id bigint, namedest string, step int, dest_txn_count_prior bigint, dest_amount_prior_sum double, "
        "dest_avg_amount_prior double, dest_prev_step int, dest_time_since_prev int, amount_vs_dest_prior_avg double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._memory = AccountStateStore(
            spark, f"{folder}/digests", RECEIVER.account, order=self._ARRIVAL_ORDER
        )
        self._enriched = BatchLog(spark, f"{folder}/enriched", self._SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._memory.opening_for(batch_df, batch_id) as state_df:
            history_df = with_history(
                batch_df, [replace(RECEIVER, opening=state_df)], self._ARRIVAL_ORDER
            )
            enriched_df = with_history_comparisons(history_df, [RECEIVER]).select(
                "row_id", "namedest", "step", *RECEIVER_HISTORY_FEATURES
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self._enriched.append(batch_id, enriched_df),
                    lambda: self._memory.table.update(
                        batch_id, self._memory.extend(state_df, batch_df)
                    ),
                ],
            )

    def result(self) -> DataFrame:
        """Return all enriched rows."""
        return self._enriched.read()

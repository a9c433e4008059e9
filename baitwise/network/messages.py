"""Message passing along edges for iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr

from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.network.edges import to_directed_arcs, degrees
from baitwise.session import get_task_count

ARCS_PER_SALT = 10_000


class MessagePasser:
    """Context manager that caches a network's arcs so that iterations never reshuffle them.

    Small sets of senders are broadcast. For larger ones, the arcs are partitioned by sender once
    and cached, with hubs salted across partitions to avoid skew, and only the senders are shuffled.
    """

    def __init__(self, edges: DataFrame):
        self._arcs = materialize(to_directed_arcs(edges))
        self.degrees = measure(degrees(self._arcs))
        self._hubs: MaterializedFrame | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> MessagePasser:
        return self

    def __exit__(self, *error: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def send(self, senders: MaterializedFrame) -> DataFrame:
        """Join ``senders`` to the arcs on ``protein``, giving one row per sender and ``partner``."""
        if senders.is_small:
            return self._arcs.join(senders.side(), "protein")
        if self._placed is None:
            self._place_arcs()
        salted_senders = self._salted(senders.rows, "explode(sequence(0, {salts} - 1))")
        return self._placed.join(salted_senders, ["protein", "salt"]).drop("salt")

    def _place_arcs(self) -> None:
        n_salts = ceil(col("degree") / ARCS_PER_SALT).alias("salts")
        self._hubs = measure(
            self.degrees.rows.select("protein", n_salts).filter("salts > 1")
        )
        self._placed = (
            self._salted(self._arcs, "pmod(xxhash64(partner), {salts})")
            .repartition(get_task_count(self._arcs.sparkSession), "protein", "salt")
            .sortWithinPartitions("protein", "salt")
            .persist()
        )

    def _salted(self, rows: DataFrame, salt_template: str) -> DataFrame:
        salt = expr(salt_template.format(salts="coalesce(salts, 1)"))
        with_salt_counts = rows.join(self._hubs.side(), "protein", "left")
        return with_salt_counts.withColumn("salt", salt).drop("salts")

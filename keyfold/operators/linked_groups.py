"""Groups of linked members, kept up to date as links arrive day by day.

Members belong to one group when shared things (accounts that used the same
device, say) connect them, directly or through others.  A group is named after
its smallest member.

Three tables hold what is known: each member's group, one member for each thing
seen, and the changes of every day.  A new day is compared with these alone.
Its pairs link groups, not members, so connected components run on a graph of
the groups that the day touches.  Each table changes in one step, in an order
that lets a stopped day be taken up again: the changes first, then what follows
from them.

Both sides of every join grow with the members, so they are merged, not
broadcast: a broadcast passes through the driver, once for every join and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.operators.components import connected_components
from keyfold.operators.parts import PartTable
from keyfold.session import stored


class LinkedGroups:
    """The groups stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        def table(name: str, columns: str) -> PartTable:
            return PartTable(spark, f"{path}/{name}", StructType.fromDDL(columns))

        self.groups = table("groups", "member string, name string")
        self.things = table("things", "thing string, member string")
        self.changed = table("changes", "day bigint, member string, name string, previous string")

    def add_day(self, day: int, pairs: DataFrame) -> None:
        """Add the (member, thing) ``pairs`` of ``day``; days must come in order, and one added before is left out."""
        groups, things, changed = (t.newest() for t in (self.groups, self.things, self.changed))
        if things.number >= day:
            return
        known = self.things.read(things).withColumnRenamed("member", "known").hint("merge")
        # Stored first, so that the pairs of a thing shared by very many members can be split over tasks.
        seen = stored(pairs.groupBy("thing").agg(F.min("member").alias("first")).join(known, "thing", "left"), "groups")
        if changed.number < day:
            held = self.groups.read(groups)
            changed = self.changed.publish(day, self._changes(pairs, seen, held).withColumn("day", F.lit(day).cast("bigint")),
                                           F.col("day"), [str(day)], ["member"])
        if groups.number < day:
            new, held = self.changed.read(changed, [str(day)]), self.groups.read(groups)
            kept = held.join(new.select("member").hint("merge"), "member", "left_anti")
            self.groups.publish(day, kept.unionByName(new.select("member", "name")), F.lit("all"), ["all"], ["member"])
        self.things.publish(day, seen.where("known IS NULL").select("thing", F.col("first").alias("member")),
                            F.lit(day), [str(day)], ["thing"])

    @staticmethod
    def _changes(pairs: DataFrame, seen: DataFrame, held: DataFrame) -> DataFrame:
        """Members whose group is new or has another name once ``pairs`` are added to the groups ``held``."""
        links = pairs.join(seen.hint("merge"), "thing").select("member", F.coalesce("known", "first").alias("other")).distinct()
        named = held.select(F.col("member").alias("other"), F.col("name").alias("other_name"))
        links = stored(links.join(held.hint("merge"), "member", "left").join(named.hint("merge"), "other", "left"), "groups")
        ends = links.select(F.coalesce("name", "member").alias("src"), F.coalesce("other_name", "other").alias("dst")).distinct()
        merged = connected_components(ends)  # a group that meets no other is linked with itself
        members = held.select("member", F.col("name").alias("node"), F.col("name").alias("previous")).unionByName(
            links.where("name IS NULL").select("member", F.col("member").alias("node"), F.lit(None).cast("string").alias("previous"))
            .distinct())
        return (members.join(merged.hint("merge"), "node").where(~F.col("component").eqNullSafe(F.col("previous")))
                .select("member", F.col("component").alias("name"), "previous"))

    def changes(self) -> DataFrame:
        """All changes: day, member, name of the group, and its name before (null for a new member)."""
        return self.changed.read(self.changed.newest())

"""Applying the ordered log of write calls to the tree, without stepping through it.

An entry exists from an accepted upsert until the next delete that covers it. Which delete that is does not
depend on whether the upsert is accepted, so it is found first, for all upserts at once. Whether an entry
exists at some moment is then a lookup of its latest accepted upsert. Three such lookups settle the projects,
the services and the modules in turn. A module's instances follow from the accepted calls by aggregation.

The log is cut into slices of seq, so a busy project or module is spread over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.maps import nested_literal
from tallyfleet.functions.text import any_of, null_to_empty, present
from tallyfleet.operators.joins import salted_join, with_bloom_filter_match
from tallyfleet.operators.keyed import summed
from tallyfleet.operators.ordered import SLICE_COLUMN, SlicedWindow, bucketize
from tallyfleet.operators.tree import (
    ENTRY_KEYS,
    PATH_COLUMNS,
    expand_to_all_levels,
    modules,
    entity_path_columns,
)
from tallyfleet.operators.wildcards import (
    WILDCARD,
    alias_as_scopes,
    scope_columns,
    explode_scopes,
)
from tallyfleet.session import get_shuffle_partitions
from tallyfleet.sources.folders import materialize

# Stored entries count as upserts before every call, and what no delete removes lives until after every call.
MIN_SEQ = -(2**63)
MAX_SEQ = 2**63 - 1

ROWS_PER_SLICE = 200_000

_EDIT_ACTIONS = ("add_instances", "remove_instances")
_RESET_ACTIONS = ("upsert", "set")


@dataclass(frozen=True)
class Slicing:
    """Where the log is cut into slices of seq."""

    cuts: Sequence[int]

    @classmethod
    def for_log(cls, log: DataFrame, rows_per_slice: int) -> "Slicing":
        """Cuts at quantiles of the calls' seq, which may have gaps of any size."""
        slices = get_shuffle_partitions(log) + 1 + log.count() // rows_per_slice
        shares = nested_literal(
            [part / slices for part in range(1, slices)], "ARRAY<DOUBLE>"
        )
        (cuts,) = (
            log.filter(F.col("seq") != MIN_SEQ)
            .agg(F.percentile_approx("seq", shares, 20 * slices))
            .first()
        )
        return cls(cuts or range(1, slices))

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice. Stored entries share one seq, so they are dealt to slices ahead of the calls'."""
        seq = F.col("seq")
        dealt = -1 - F.pmod(F.hash(*PATH_COLUMNS), F.lit(len(self.cuts) + 1))
        return rows.withColumn(
            SLICE_COLUMN,
            F.when(seq == MIN_SEQ, dealt).otherwise(bucketize(seq, self.cuts)),
        )


@dataclass(frozen=True)
class ReplayResult:
    """The settled log: every stored entry and every call, with its `outcome` and its entry's `alive_until`."""

    log: DataFrame
    slicing: Slicing

    def outcomes(self) -> DataFrame:
        """Every call on the tree with its outcome: ok, or why it was refused."""
        return self.log.filter(F.col("seq") != MIN_SEQ).select(
            "seq", "op", *ENTRY_KEYS, "instances", "outcome"
        )

    def rejected(self) -> DataFrame:
        """The refused calls, with the `reason`."""
        return (
            self.outcomes()
            .filter(F.col("outcome") != "ok")
            .withColumnRenamed("outcome", "reason")
        )

    def final_entries(self) -> DataFrame:
        """The tree after the last call; each module's instances are in the order that the calls leave them in."""
        lasting = self._accepted().filter(F.col("alive_until") == MAX_SEQ)
        entries = (
            lasting.filter(F.col("op").isin(*_RESET_ACTIONS))
            .groupBy(*ENTRY_KEYS)
            .agg(F.max("seq").alias("reset_seq"))
        )
        resets = modules(entries)
        since_reset = salted_join(
            modules(lasting), resets, ENTRY_KEYS, by=["seq"]
        ).filter("seq >= reset_seq")
        filled = resets.join(
            _resolve_instance_lists(since_reset), list(ENTRY_KEYS), "left"
        )
        # With the entity as a constant, a reader of only the projects or services skips all work on the modules.
        module_rows = filled.selectExpr(
            "'module' AS entity",
            *PATH_COLUMNS,
            "coalesce(instances, array()) AS instances",
        )
        return _union_by_name(
            module_rows, entries.filter("entity != 'module'").select(*ENTRY_KEYS)
        )

    def lifetimes(self) -> DataFrame:
        """Each unbroken existence of an entry: `from_seq` is null if it was stored, `to_seq` if it lasts."""
        lives = (
            self._accepted()
            .groupBy(*ENTRY_KEYS, "alive_until")
            .agg(F.min("seq").alias("seq"))
        )
        return lives.select(
            *ENTRY_KEYS, *_seq_bounds(F.col("seq"), F.col("alive_until"))
        )

    def memberships(self) -> DataFrame:
        """Each unbroken spell of an instance in a module, numbered from 1 and limited like `lifetimes`."""
        seq = F.col("seq")
        holds = F.col("op") != "remove_instances"

        def joins(earlier: Column, current: Column) -> Column:
            still_member = earlier["holds"] & (earlier["until"] >= current["seq"])
            return current["holds"] & ~still_member.eqNullSafe(True)

        pieces = _seq_window(*PATH_COLUMNS, "instance").runs(
            self._module_calls().withColumn(
                "instance", F.explode(F.array_distinct("instances"))
            ),
            F.struct(seq, holds.alias("holds"), "until"),
            joins,
            began=F.min(seq),
            kept_until=F.max(F.when(holds, F.col("until"))),
            removed_at=F.min(F.when(~holds, seq)),
        )
        return (
            pieces.filter("run_no > 0")
            .groupBy(
                *PATH_COLUMNS, "instance", F.col("run_no").cast("int").alias("spell_no")
            )
            .agg(
                *_seq_bounds(
                    F.min("began"), F.least(F.max("kept_until"), F.min("removed_at"))
                )
            )
        )

    def placements(self) -> DataFrame:
        """Each `place` that an instance has had in a module's list, limited like `lifetimes`.

        At any moment, the list is the instances of the placements then in force, ordered by place.
        """
        op = F.col("op")
        seq = F.col("seq")
        timeline = _seq_window(*PATH_COLUMNS, "instance")
        removes = op == "remove_instances"
        resets = op.isin(*_RESET_ACTIONS)
        names = F.when(resets, F.col("instances")).otherwise(
            F.array_distinct("instances")
        )
        mentions = (
            self._module_calls()
            .select("*", F.posexplode(names).alias("position", "instance"))
            .drop("instances")
        )
        judged = timeline.previous(
            materialize(mentions),
            held_until=F.when(removes, seq).otherwise(F.col("until")),
        )
        # Adding a name that the module holds already changes nothing.
        effective = materialize(
            judged.filter(
                removes | resets | ~(F.col("held_until") > seq).eqNullSafe(True)
            )
        )
        placed = timeline.following(effective, removed_at=F.when(removes, seq)).filter(
            ~removes
        )
        place = F.struct(seq, "position").alias("place")
        return placed.select(
            *ENTRY_KEYS,
            "instance",
            place,
            *_seq_bounds(seq, F.least("until", "removed_at")),
        )

    def ownerships(self) -> DataFrame:
        """Each unbroken stretch in which an entry or a module below it held an instance, limited like `lifetimes`."""
        held = [*ENTRY_KEYS, "instance"]
        steps = expand_to_all_levels(self.memberships()).selectExpr(
            *held,
            f"stack(2, coalesce(from_seq, {MIN_SEQ}L), 1, coalesce(to_seq, {MAX_SEQ}L), -1) AS (seq, step)",
        )
        timeline = _seq_window(*held)
        changes = materialize(self.slicing.cut(summed(steps, [*held, "seq"])))
        turns = timeline.running_total(changes, "step", "holders").filter(
            "(holders = 0) != (holders - step = 0)"
        )
        stretches = timeline.following(materialize(turns), until=F.col("seq")).filter(
            "holders > 0"
        )
        return stretches.select(*held, *_seq_bounds(F.col("seq"), F.col("until")))

    def _accepted(self) -> DataFrame:
        return self.log.filter("outcome = 'ok' AND op != 'delete'")

    def _module_calls(self) -> DataFrame:
        """The accepted calls on modules. What one lists stays `until` the module is next replaced or deleted."""
        resets_at = F.when(F.col("op").isin(*_RESET_ACTIONS), F.col("seq"))
        calls = _seq_window(*PATH_COLUMNS).following(
            modules(self._accepted()), next_reset=resets_at
        )
        return calls.withColumn("until", F.least("next_reset", "alive_until"))


def replay_commands(
    entries: DataFrame, commands: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> ReplayResult:
    """Settle the calls on projects, services and modules in seq order, starting from the stored `entries`."""
    stored = entries.select(
        F.lit(MIN_SEQ).alias("seq"),
        F.lit("upsert").alias("op"),
        *ENTRY_KEYS,
        "instances",
    )
    calls = (
        commands.filter(F.col("entity").isin(*PATH_COLUMNS))
        .withColumns(entity_path_columns())
        .select(
            "seq", "op", *ENTRY_KEYS, "instances", _static_outcome().alias("outcome")
        )
    )
    log = materialize(_union_by_name(stored, calls))
    slicing = Slicing.for_log(log, rows_per_slice)
    undecided = slicing.cut(log.filter(F.isnull("outcome")))
    upserts = materialize(_get_upsert_lifetimes(undecided))
    others = undecided.filter("op != 'upsert'")

    # A level looks at its own calls and at the upserts of the level below, which it then hands down.
    entity = F.col("entity")
    settled = log.filter(present("outcome"))
    handed_down = upserts.filter(entity == PATH_COLUMNS[0])
    for depth, level in enumerate(PATH_COLUMNS):
        below = upserts.filter(entity.isin(*PATH_COLUMNS[depth + 1 : depth + 2]))
        judged = materialize(
            _reject_missing_at_level(
                _union_by_name(
                    _union_by_name(handed_down, below), others.filter(entity == level)
                ),
                level,
            )
        )
        # With the entity as a constant, a reader of one level opens only that level's table.
        settled = _union_by_name(
            settled, judged.filter(entity == level).withColumn("entity", F.lit(level))
        )
        handed_down = judged.filter(entity != level)
    return ReplayResult(settled.fillna({"outcome": "ok"}), slicing)


def _seq_window(*keys: str) -> SlicedWindow:
    return SlicedWindow(keys, ["seq"])


def _union_by_name(some: DataFrame, others: DataFrame) -> DataFrame:
    return some.unionByName(others, allowMissingColumns=True)


def _static_outcome() -> Column:
    """The outcome of a call that cannot act whatever the tree holds; null for the others."""
    op, entity = F.col("op"), F.col("entity")
    known = op.isin("upsert", "set", "delete") | (
        op.isin(*_EDIT_ACTIONS) & (entity == "module")
    )
    misnamed = [
        entity.isin(*PATH_COLUMNS[depth:]) & null_to_empty(name).isin("", WILDCARD)
        for depth, name in enumerate(PATH_COLUMNS)
    ]
    return (
        F.when(~known.eqNullSafe(True), "unknown_op")
        .when(
            (op == "delete") & ~present(*PATH_COLUMNS),
            F.when(entity == "project", "not_found").otherwise("ok"),
        )
        .when((op != "delete") & any_of(*misnamed), "invalid_name")
        .when(
            op.isin(*_EDIT_ACTIONS) & (F.zeroifnull(F.array_size("instances")) == 0),
            "empty_list",
        )
    )


def _get_upsert_lifetimes(log: DataFrame) -> DataFrame:
    """The upserts with `alive_until`. Each looks ahead in the at most eight scopes that can cover its entry."""
    scope = ["entity", *scope_columns(PATH_COLUMNS)]
    deletes = log.filter("op = 'delete'").select(
        "entity",
        *alias_as_scopes(PATH_COLUMNS),
        "seq",
        SLICE_COLUMN,
        F.col("seq").alias("deletes"),
    )
    looks = with_bloom_filter_match(
        explode_scopes(log.filter("op = 'upsert'"), PATH_COLUMNS),
        deletes.select(*scope),
        scope,
    )
    in_own_scope = F.array(*PATH_COLUMNS) == F.array(*scope_columns(PATH_COLUMNS))
    return (
        _seq_window(*scope)
        .following(
            _union_by_name(looks.filter(F.col("maybe_wanted") | in_own_scope), deletes),
            next_delete=F.col("deletes"),
        )
        .filter("deletes IS NULL")
        .groupBy(*log.columns)
        .agg(F.coalesce(F.min("next_delete"), F.lit(MAX_SEQ)).alias("alive_until"))
    )


def _reject_missing_at_level(log: DataFrame, level: str) -> DataFrame:
    """Refuse the calls that need an entry of this level which does not exist at their moment."""
    op = F.col("op")
    entity = F.col("entity")
    seq = F.col("seq")
    depth = PATH_COLUMNS.index(level)
    own = entity == level
    child = entity.isin(*PATH_COLUMNS[depth + 1 : depth + 2])
    creates = own & (op == "upsert") & F.isnull("outcome")
    needs_parent = child & (op == "upsert") & (seq != MIN_SEQ)
    deletes_one_project = (
        (op == "delete") & (entity == "project") & (F.col("project") != WILDCARD)
    )
    needs_itself = own & (op.isin("set", *_EDIT_ACTIONS) | deletes_one_project)
    absent = F.isnull("found_until") | (F.col("found_until") < seq)
    refusal = F.when(absent & needs_parent, "parent_missing").when(
        absent & needs_itself, "not_found"
    )
    return (
        _seq_window(*PATH_COLUMNS[: depth + 1])
        .previous(log, found_until=F.when(creates, F.col("alive_until")))
        .withColumns(
            {
                "outcome": F.coalesce("outcome", refusal),
                "alive_until": F.when(needs_itself, F.col("found_until")).otherwise(
                    F.col("alive_until")
                ),
            }
        )
        .drop("found_until")
    )


def _resolve_instance_lists(calls: DataFrame) -> DataFrame:
    """Each module's list from its last replacement (`reset_seq`) and the edits after it.

    A name stands at every place that the replacement gave it, unless it was removed since. Otherwise it stands
    once, where it was first added after its last removal.
    """
    name = [*ENTRY_KEYS, "instance"]
    place = F.struct("seq", "position")
    mentions = calls.select(
        *ENTRY_KEYS,
        "seq",
        "op",
        "reset_seq",
        F.posexplode("instances").alias("position", "instance"),
    )
    removals = (
        mentions.filter("op = 'remove_instances'")
        .groupBy(*name)
        .agg(F.max("seq").alias("removed_at"))
    )
    return (
        salted_join(mentions, removals, name, by=["seq"], how="left")
        .filter("removed_at IS NULL OR seq > removed_at")
        .groupBy(*name)
        .agg(
            F.collect_list(F.when(F.expr("seq = reset_seq"), place)).alias("given"),
            F.min(place).alias("added"),
        )
        .select(
            *name,
            F.explode(F.expr("if(size(given) > 0, given, array(added))")).alias(
                "place"
            ),
        )
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "instance")))[
                "instance"
            ].alias("instances")
        )
    )


def _seq_bounds(began: Column, ended: Column) -> list[Column]:
    return [
        F.nullif(began, F.lit(MIN_SEQ)).alias("from_seq"),
        F.nullif(ended, F.lit(MAX_SEQ)).alias("to_seq"),
    ]

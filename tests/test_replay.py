"""Tests comparing set-based command replay with a sequential reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from tallyfleet.operators.replay import ROWS_PER_SLICE, replay_commands
from tests import awkward_fleet
from tests.compare import assert_rows
from tests.made_up import at, make_df

DEPTH = {"project": 1, "service": 2, "module": 3}


class ReferenceTree:
    """In-memory reference tree that maps paths to instances and applies commands sequentially."""

    def __init__(self, entries, commands):
        self.rows = {
            tuple(path[: DEPTH[entity]]): list(instances or [])
            for entity, *path, instances in entries
        }
        self.outcomes = []
        self.spells = defaultdict(list)
        self.members = set()
        self.lists = {}
        self.note_members(None)
        for seq, _, op, entity, *path, instances, _ in sorted(commands):
            if entity in DEPTH:
                self.outcomes.append(
                    (seq, self.apply(op, tuple(path[: DEPTH[entity]]), instances or []))
                )
                self.note_members(seq)
                self.lists[seq] = {
                    path: instances
                    for path, instances in self.rows.items()
                    if len(path) == 3 and instances
                }

    def apply(self, op, path, instances):
        is_list_edit = op in ("add_instances", "remove_instances") and len(path) == 3
        if op == "delete":
            matched_paths = [
                key
                for key in self.rows
                if len(key) == len(path)
                and all(a in ("all", b) for a, b in zip(path, key))
            ]
            self.rows = {
                key: value
                for key, value in self.rows.items()
                if key not in matched_paths
            }
            return (
                "ok"
                if matched_paths or len(path) > 1 or path == ("all",)
                else "not_found"
            )
        if not is_list_edit and op not in ("upsert", "set"):
            return "unknown_op"
        if {None, "", "all"} & set(path):
            return "invalid_name"
        if is_list_edit and not instances:
            return "empty_list"
        if op == "upsert" and len(path) > 1 and path[:-1] not in self.rows:
            return "parent_missing"
        if op != "upsert" and path not in self.rows:
            return "not_found"
        if op == "add_instances":
            instances = self.rows[path] + [
                name for name in dict.fromkeys(instances) if name not in self.rows[path]
            ]
        elif op == "remove_instances":
            instances = [name for name in self.rows[path] if name not in instances]
        self.rows[path] = instances
        return "ok"

    def note_members(self, seq):
        module_instances = [
            (path, name)
            for path, instances in self.rows.items()
            if len(path) == 3
            for name in instances
        ]
        members = {
            (path[:depth], name)
            for path, name in module_instances
            for depth in DEPTH.values()
        }
        for member in members - self.members:
            self.spells[member].append([seq, None])
        for member in self.members - members:
            self.spells[member][-1][1] = seq
        self.members = members

    def entries(self):
        return [
            (*path_to_entry(path), instances if len(path) == 3 else None)
            for path, instances in self.rows.items()
        ]

    def memberships(self):
        module_intervals = {
            (*path, name): intervals
            for (path, name), intervals in self.spells.items()
            if len(path) == 3
        }
        return [
            (*member, i, *interval)
            for member, intervals in module_intervals.items()
            for i, interval in enumerate(intervals, 1)
        ]

    def ownerships(self):
        return [
            (*path_to_entry(path), name, *interval)
            for (path, name), intervals in self.spells.items()
            for interval in intervals
        ]


def path_to_entry(path):
    return list(DEPTH)[len(path) - 1], *(*path, "", "")[:3]


@pytest.mark.parametrize(
    ("seed", "rows_per_slice"),
    [(1, ROWS_PER_SLICE), (2, ROWS_PER_SLICE), (3, 7), (4, 200)],
)
def test_replay_matches_reference_implementation(spark, seed, rows_per_slice):
    rng = Random(seed)
    entries = awkward_fleet.tree(rng)
    commands = awkward_fleet.random_commands(rng, 1500)
    reference = ReferenceTree(entries, commands)
    replay = replay_commands(
        make_df(spark, "view_entries", entries),
        make_df(spark, "admin_commands", commands),
        rows_per_slice,
    )
    assert len(replay.slicing.cuts) > len(reference.outcomes) // rows_per_slice
    assert_rows(replay.outcomes().select("seq", "outcome"), reference.outcomes)
    assert_rows(replay.final_entries(), reference.entries())
    assert_rows(replay.memberships(), reference.memberships())
    assert_rows(replay.ownerships(), reference.ownerships())
    placements = sorted(replay.placements().collect(), key=lambda row: row.place)
    for seq, expected_lists in reference.lists.items():
        actual_lists = defaultdict(list)
        for _, *path, name, _, from_seq, to_seq in placements:
            if (from_seq is None or from_seq <= seq) and (
                to_seq is None or seq < to_seq
            ):
                actual_lists[tuple(path)].append(name)
        assert actual_lists == expected_lists


def test_edits_preserve_duplicates_and_order_and_deletes_do_not_cascade(spark):
    entries = [
        ("project", "p", "", "", None),
        ("module", "p", "s", "m", ["b", "a", "b", "c", "c"]),
    ]
    operations = [
        ("delete", "project", None),
        ("add_instances", "module", ["e", "b", "d", "e"]),
        ("remove_instances", "module", ["c", "e"]),
        ("add_instances", "module", ["e", "c", "d"]),
        ("upsert", "module", ["lost"]),
    ]
    commands = [
        (seq, at(0), op, entity, "p", "s", "m", instances, None)
        for seq, (op, entity, instances) in enumerate(operations)
    ]
    replay = replay_commands(
        make_df(spark, "view_entries", entries),
        make_df(spark, "admin_commands", commands),
    )
    assert_rows(
        replay.final_entries(),
        [("module", "p", "s", "m", ["b", "a", "b", "d", "e", "c"])],
    )
    assert_rows(replay.rejected().select("seq", "reason"), [(4, "parent_missing")])

"""Generate a small fleet dataset that covers boundary values and every kind of invalid input.

All data, including the malformed payloads, is synthetic. Values are drawn from small pools so that
ties, duplicates and collisions are common.
"""

import json
from pathlib import Path
from random import Random

from tallyfleet.functions.clock import DAY, HOUR
from tallyfleet.measurements import HOST_MEASUREMENTS, INTEGER_TAGS, MEASUREMENTS
from tallyfleet.operators.requests import REQUIRED_PARAMETERS
from tests.made_up import add_file, at

FILES_PER_TABLE = 3

_ADDRESSES = ["10.0.0.1", "10.0.0.10", "10.0.0.2", "all", "\U0001f600", "￮"]
_COUNTER_KEYS = [
    "hits",
    "Hits",
    "hits ",
    "all",
    "instance",
    "a@b",
    "café",
    "café",
    "10.0.0.2",
    "\U0001f600",
    "￮",
]
_EDGE_CASE_MEASUREMENTS = [
    "spool",
    "CPU",
    "a/b=c%",
    "温度",
    "x" * 300,
    "007",
    "__HIVE_DEFAULT_PARTITION__",
    "~x",
]
_DEVICES = ["/dev/vda", "/dev/vdb", "tmpfs", "eth0", "lo", ""]
_BOUNDARY_OFFSETS = [
    0,
    -60,
    -HOUR,
    -3 * HOUR,
    -6 * HOUR,
    -12 * HOUR,
    -DAY,
    -7 * DAY,
    -30 * DAY,
    -90 * DAY,
]
_DURATIONS = [30, 7, HOUR, 0, None, -5, DAY]
_NAMES = ["p", "q", "All"]


def write(data_dir: Path, seed: int) -> None:
    """Write all input tables, each shuffled and split across several files."""
    rng = Random(seed)
    pairs = {
        (rng.choice([*_COUNTER_KEYS, "x", "y", "z"]), rng.choice([*_ADDRESSES, *"uvw"]))
        for _ in range(16)
    }
    tables = {
        "agent_configs": [_random_agent(rng, agent_id) for agent_id in range(60)],
        "host_samples": [_random_sample(rng, sample_id) for sample_id in range(120)],
        "datagrams": _add_duplicates(rng, [_random_datagram(rng) for _ in range(600)]),
        "envelopes": _add_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(400)]
        ),
        "points": [
            _random_point(rng, point_id)
            for point_id in rng.sample(range(-50, 10**6), 6000)
        ],
        "node_catalog": [
            _random_node(rng, address)
            for address in [*_ADDRESSES[1:], *map(str, range(45))]
        ],
        "instance_catalog": [
            (key,) for key in [*_COUNTER_KEYS[2:], "retired", "line\rend"]
        ],
        "instance_mapping": [
            (f"{key}@{address}", key, address) for key, address in sorted(pairs)
        ],
        "view_entries": tree(rng),
        "admin_commands": random_commands(rng, 500),
        "api_requests": [_random_request(rng, request_id) for request_id in range(400)],
    }
    tables["datagram_arrivals"] = [
        _random_arrival(Random(arrival_id), arrival_id) for arrival_id in range(900)
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            add_file(data_dir, name, rows[file_index::FILES_PER_TABLE])


def tree(rng: Random) -> list[tuple]:
    """Generate random tree entries, some of them orphaned."""
    entries = [("project", project, "", "", None) for project in _NAMES]
    entries += [
        ("service", project, service, "", None)
        for project in _NAMES
        for service in _NAMES
    ]
    entries += [
        ("module", p, s, m, _random_instances(rng))
        for p in _NAMES
        for s in _NAMES
        for m in _NAMES
    ]
    return [entry for entry in entries if rng.random() < 0.7]


def random_commands(rng: Random, count: int) -> list[tuple]:
    """Generate admin commands, a third of them on one module. Timestamps do not always follow sequence order."""
    rows = []
    for index, seq in enumerate(sorted(rng.sample(range(-1000, 10**12), count))):
        op = _choose_with_outliers(
            rng,
            ["upsert"] * 4
            + ["set", "delete"]
            + ["add_instances", "remove_instances"] * 2,
            "UPSERT",
            None,
        )
        entity = _choose_with_outliers(
            rng,
            ["project", "service", "module", "module", "module"],
            "node",
            "instance",
            "tree",
            None,
        )
        names = _NAMES + ["all"] * (op == "delete")
        path = (
            ["p"] * 3
            if rng.random() < 0.33
            else [_choose_with_outliers(rng, names, "all", "", None) for _ in range(3)]
        )
        issued_at = at((index - count + rng.randint(-3, 3)) * 10)
        rows.append(
            (
                seq,
                issued_at,
                op,
                entity,
                *path,
                _random_instances(rng),
                rng.choice([*_COUNTER_KEYS, *_ADDRESSES, None]),
            )
        )
    return rows


def _choose_with_outliers(rng: Random, common_values: list, *outliers):
    return rng.choice(outliers if rng.random() < 0.1 else common_values)


def _shuffle_and_drop_fields(rng: Random, fields: dict) -> dict:
    """Return the fields in random order, with a few set to null or dropped."""
    items = [
        (name, value if rng.random() > 0.02 else None)
        for name, value in fields.items()
        if rng.random() > 0.02
    ]
    return dict(rng.sample(items, len(items)))


def _add_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_timestamp(rng: Random):
    if rng.random() < 0.3:
        return at(
            rng.choice(_BOUNDARY_OFFSETS) + rng.choice([0, 0, 1e-6, -1e-6, 30, -30])
        )
    return at(
        rng.choice([0, -2 * HOUR])
        - 10 * rng.randrange(-6, 120)
        + rng.choice([0, 0, 0.25])
    )


def _random_instances(rng: Random) -> list[str] | None:
    return _choose_with_outliers(
        rng, [rng.choices(_COUNTER_KEYS[:6], k=rng.randint(1, 4))], [], [""], None
    )


def _fuzz_json(rng: Random, value: dict) -> str | None:
    text = json.dumps(
        value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        " ",
        "[]",
        "7",
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        text + text,
        f"[{text}]",
    ]
    return _choose_with_outliers(
        rng,
        [text, text.replace("\n", "\r\n") + "\n"],
        *malformed,
        text.replace('"', "'"),
        "{}",
    )


def _random_agent(rng: Random, agent_id: int) -> tuple:
    def make_plugin(name: str, settings: dict, **extra_fields) -> dict:
        active = rng.random() > 0.03
        return _shuffle_and_drop_fields(
            rng,
            {
                "plugin_name": name,
                "active": active,
                "config": _shuffle_and_drop_fields(rng, settings),
                **extra_fields,
            },
        )

    def make_input_settings() -> dict:
        include = rng.choice(["", "([;^/dev/", "vda$; tmpfs", "eth0;;eth0", "LO", None])
        return {"udp_address": "", **({} if include is None else {"include": include})}

    def make_output_plugin(name: str) -> dict:
        target = {
            "type": _choose_with_outliers(rng, ["stdout", "stderr"], "file"),
            "topic": _choose_with_outliers(rng, ["t"], "温 /"),
        }
        input_flags = {
            input_name: rng.random() < 0.8
            for input_name in rng.sample(input_names, rng.randint(0, 6))
        }
        return make_plugin(
            name,
            {**target, "address": "a", "db_name": "d"},
            inputs=_shuffle_and_drop_fields(rng, input_flags),
        )

    input_names = [*MEASUREMENTS, "spool"]
    output_names = ["console", "topic", "docstore", "tsdb", "archive"]
    node = {
        "name": rng.choice(["", "n"]),
        "ip": rng.choice(["", "10.0.0.1"]),
        "transfer_queue": {"buffer_size": 5},
    }
    config = {
        "node": _shuffle_and_drop_fields(rng, node),
        "input_plugin": [
            make_plugin(
                name,
                make_input_settings(),
                duration=_DURATIONS[(agent_id + index) % len(_DURATIONS)],
            )
            for index, name in enumerate(
                _choose_with_outliers(rng, [input_names], input_names * 2, [])
            )
        ],
        "output_plugin": [
            make_output_plugin(name)
            for name in _choose_with_outliers(rng, [output_names], output_names * 2, [])
        ],
    }
    return (
        agent_id,
        f"host-{agent_id}",
        _choose_with_outliers(rng, _ADDRESSES, None),
        _fuzz_json(rng, _shuffle_and_drop_fields(rng, config)),
    )


def _random_tags(rng: Random, names: tuple[str, ...]) -> dict:
    return {
        name: (
            _choose_with_outliers(rng, [8], 0, -4)
            if name in INTEGER_TAGS
            else _choose_with_outliers(rng, _DEVICES[:1], *_DEVICES)
        )
        for name in names
    }


def _random_sample(rng: Random, sample_id: int) -> dict:
    def make_reading(measurement) -> dict:
        devices = {
            name: rng.choice(_DEVICES)
            for name in ("device_name", "interface")
            if name in measurement.tags
        }
        fields = {name: rng.randrange(100) for name in measurement.fields}
        return _shuffle_and_drop_fields(
            rng, {**_random_tags(rng, measurement.tags), **devices, **fields}
        )

    sample = {
        "sample_id": sample_id,
        "agent_id": rng.randrange(64),
        "sampled_at": _random_timestamp(rng),
    }
    for spec in HOST_MEASUREMENTS:
        readings = (
            [make_reading(spec) for _ in range(rng.randrange(4))]
            if spec.per_device
            else make_reading(spec)
        )
        sample[spec.name] = _choose_with_outliers(rng, [readings], None)
    return sample


def _random_datagram(rng: Random) -> tuple:
    outlier_amounts = [
        "",
        " 5",
        "5\n",
        "1.5",
        "1|2",
        "٣",
        "-",
        str(2**63),
        str(-(2**63)),
        "0" * 40 + "7",
        "0" * 4096,
    ]
    payload = f"{_choose_with_outliers(rng, _COUNTER_KEYS[:3], '', *_COUNTER_KEYS)}|{_choose_with_outliers(rng, ['1', '+2', '-3', str(2**63 - 1)], *outlier_amounts)}"
    sender = (
        rng.randrange(12),
        _choose_with_outliers(rng, _ADDRESSES[:2], "", None),
        _choose_with_outliers(rng, ["h"], "", None),
    )
    received_at = at(_choose_with_outliers(rng, [rng.randrange(-40, 40)], -DAY, -1e-6))
    return (
        *sender,
        rng.choice(["udp", "unix"]),
        received_at,
        _choose_with_outliers(rng, [payload], None, "", "hits"),
    )


def _random_arrival(rng: Random, arrival_id: int) -> tuple:
    *sender, _, payload = _random_datagram(rng)
    arrival_offset = 5 * rng.randrange(-90, 0)
    return (
        arrival_id,
        at(arrival_offset),
        *sender,
        at(arrival_offset - rng.choice([0, 0, 1e-6, 60, 70, 95, 130, DAY])),
        payload,
    )


def _random_series(rng: Random) -> tuple[str, tuple[str, ...], list[str]]:
    name = _choose_with_outliers(
        rng,
        [*MEASUREMENTS, "cpu", "node", "application", "application", "spool"],
        *_EDGE_CASE_MEASUREMENTS,
    )
    spec = MEASUREMENTS.get(name, MEASUREMENTS["net"])
    return (
        name,
        spec.tags,
        list(spec.fields)
        or [_choose_with_outliers(rng, _COUNTER_KEYS[:3], "", *_COUNTER_KEYS)],
    )


def _random_message(rng: Random, message_id: int) -> tuple:
    name, tags, fields = _random_series(rng)

    def make_record() -> dict:
        time = f"{at(rng.choice([0, -60])):%Y-%m-%d %H:%M:%S}"
        invalid_times = [
            "",
            "2025-02-30 00:00:00",
            "2025-6-30 12:00:00",
            time + " ",
            time.replace(" ", "T"),
            5,
        ]
        host = {
            "node_ip": _choose_with_outliers(rng, _ADDRESSES[:1], ""),
            "node_name": "h",
        }
        record = {
            "time": _choose_with_outliers(
                rng, [time], "2025-03-09 02:30:00", *invalid_times
            ),
            "tag": _shuffle_and_drop_fields(
                rng,
                {
                    **host,
                    **_random_tags(rng, tags),
                    **_choose_with_outliers(rng, [{}], {"interface": 'q"\\\n'}),
                },
            ),
            "field": _shuffle_and_drop_fields(
                rng,
                {
                    field: _choose_with_outliers(
                        rng, [0, 5, 50.25], "5", True, 1e-7, 2**63
                    )
                    for field in fields
                },
            ),
        }
        return _shuffle_and_drop_fields(rng, record)

    envelope = {
        "name": _choose_with_outliers(rng, [name], "", 5),
        "version": _choose_with_outliers(rng, [1], 2, 1.0, "1", True),
        "data": _choose_with_outliers(
            rng, [[make_record() for _ in range(rng.randrange(4))]], {}, ""
        ),
    }
    return (
        message_id,
        rng.randrange(64),
        _random_timestamp(rng),
        _fuzz_json(rng, _shuffle_and_drop_fields(rng, envelope)),
    )


def _random_point(rng: Random, point_id: int) -> tuple:
    name, tags, fields = _random_series(rng)
    ingest_time = _random_timestamp(rng)
    sample_time = (
        ingest_time
        - (at(_choose_with_outliers(rng, [0], 60, 61, -60, -61, 8 * HOUR)) - at(0))
    ).replace(microsecond=0)
    tag_values = {
        tag.replace("instance", "interface"): str(value)
        for tag, value in _random_tags(rng, tags).items()
    }
    return (
        point_id,
        name,
        _choose_with_outliers(rng, [sample_time], sample_time, None),
        ingest_time,
        _choose_with_outliers(rng, _ADDRESSES[:2], "", None, *_ADDRESSES),
        _choose_with_outliers(rng, ["h", "h", "h", "g"], "H", "", None),
        _choose_with_outliers(
            rng,
            [*fields[:6], *{"cpu": ["idle"] * 9, "net": ["tx"] * 4}.get(name, [])],
            "",
            None,
            *fields,
        ),
        _choose_with_outliers(
            rng,
            [_shuffle_and_drop_fields(rng, tag_values)],
            None,
            {"time": "tagged", "node_name": None},
        ),
        _choose_with_outliers(
            rng, [0.0, 5.0, 5.0, 9.5, 50.25], 10.0, 100.0, 101.0, -3.0, None
        ),
    )


def _random_node(rng: Random, address: str) -> tuple:
    return address, *[
        _choose_with_outliers(
            rng, ["4", "8"], "", "unknown", "n/a", "8\n", "1234567890", None
        )
        for _ in range(10)
    ]


def _random_request(rng: Random, request_id: int) -> tuple:
    return (
        request_id,
        _random_timestamp(rng),
        _choose_with_outliers(
            rng, [*REQUIRED_PARAMETERS, "application", "modules"], "CPU", "", None
        ),
        _choose_with_outliers(rng, _ADDRESSES[:4], " 10.0.0.1", "", None),
        _choose_with_outliers(
            rng,
            ["1h", "1d", "7d", "30d", "90d", "24h", "1s", "90s", "0m"],
            "01h",
            "12345s",
            "1h\n",
            "h",
            "",
            None,
        ),
        _choose_with_outliers(rng, _COUNTER_KEYS[:4], "", None),
        *[_choose_with_outliers(rng, [*_NAMES, "all"], "", None) for _ in range(3)],
        rng.choice(
            ["^h", "s $", "caf.$", "a(", "[a-", "e.e", r"\.", "hits|@", "", None]
        ),
    )

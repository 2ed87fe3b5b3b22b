"""Definitions of the nine measurements: their tags, fields and chart settings."""

from dataclasses import dataclass

HOST_KEY = ("node_ip", "node_name")
DEVICE_TAGS = ("mount_point", "device_name", "interface")
INTEGER_TAGS = ("ncpus", "max_cpus", "bitwidth", "factor")


@dataclass(frozen=True)
class Measurement:
    """Schema and chart settings for one record type. Every record also has the tags node_ip and node_name.

    `method` is the chart's aggregate function, and `chart_tags` are the tags its series are grouped by.
    A `per_device` measurement has one record for each disk or interface of a host.
    """

    name: str
    tags: tuple[str, ...] = ()
    fields: tuple[str, ...] = ()
    method: str | None = None
    chart_tags: tuple[str, ...] = ()
    per_device: bool = False
    field_type: str = "bigint"

    @property
    def point_tags(self) -> tuple[str, ...]:
        """Tag names used in points. `instance` becomes `interface`, since points use `instance` for the field name."""
        return tuple("interface" if tag == "instance" else tag for tag in self.tags)


HOST_MEASUREMENTS = (
    Measurement(
        "node",
        tags=(
            "os",
            "os_release",
            "os_version",
            "platform",
            "host_name",
            "ncpus",
            "max_cpus",
            "bitwidth",
        ),
        fields=("heartbeat",),
    ),
    Measurement(
        "cpu",
        fields=(
            "user",
            "kernel",
            "idle",
            "iowait",
            "swap",
            "nice",
            "loadmin1",
            "loadmin5",
            "loadmin15",
        ),
        method="mean",
        field_type="double",
    ),
    Measurement(
        "memory",
        fields=(
            "total",
            "free",
            "used",
            "cache",
            "swap_total",
            "swap_free",
            "swap_used",
        ),
        method="mean",
    ),
    Measurement("page", fields=("page_in", "page_out"), method="sum"),
    Measurement(
        "process",
        fields=("total", "running", "sleeping", "stopped", "zombie"),
        method="max",
    ),
    Measurement(
        "filesystem",
        tags=("device_name", "fs_type", "mount_point"),
        fields=(
            "size",
            "used",
            "free",
            "available",
            "inodes_size",
            "inodes_used",
            "inodes_free",
            "inodes_available",
        ),
        method="max",
        chart_tags=("mount_point", "device_name"),
        per_device=True,
    ),
    Measurement(
        "net",
        tags=("instance",),
        fields=("tx", "rx", "ipackets", "opackets", "ierrors", "oerrors", "collisions"),
        method="sum",
        per_device=True,
    ),
    Measurement(
        "interfaces",
        tags=("interface", "factor", "duplex", "state"),
        fields=("speed",),
        method="mean",
        chart_tags=("interface",),
        per_device=True,
    ),
)

# Counters sent by applications: each record has one field, named after the counter's key.
APPLICATION = Measurement("application", method="sum")

MEASUREMENTS = {
    measurement.name: measurement for measurement in (*HOST_MEASUREMENTS, APPLICATION)
}
HOST_CHARTS = tuple(
    measurement.name for measurement in HOST_MEASUREMENTS if measurement.method
)
CHARTS = (*HOST_CHARTS, APPLICATION.name)


def tag_type(tag: str) -> str:
    """Return a tag's SQL type before it is cast to a string for storage."""
    return "bigint" if tag in INTEGER_TAGS else "string"


def charts_with_aggregate(method: str) -> list[str]:
    """Return the names of the measurements whose chart uses the given aggregate function."""
    return [name for name in CHARTS if MEASUREMENTS[name].method == method]


def get_host_chart_measurement(name: str) -> Measurement:
    """Return the measurement for a host chart. Raises ValueError if `name` is not a host chart."""
    if name not in HOST_CHARTS:
        raise ValueError(
            f"no host chart for measurement {name!r}; choose one of {', '.join(HOST_CHARTS)}"
        )
    return MEASUREMENTS[name]

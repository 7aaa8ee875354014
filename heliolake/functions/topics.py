"""SQL expression builders for ``<env>.<system>.<source>`` topic names and names derived from them."""

from collections.abc import Iterable

from heliolake.functions.text import literal, literal_list

PRODUCTION_PREFIX = "prod."
MEDIAN_SUFFIX = "_rolling_median"

# Sources that jobs reference by name.
CONTROLLER = "controller"
RADIATION = "roof.solar_radiation"
FLOWS = "cellar.flows"
ATRIUM = "atrium.temperatures"
TILTED_RADIATION = "roof.solar_radiation_45_deg_angle"
RECORD_TOPICS = {"controller": CONTROLLER, "radiation": RADIATION, "flow": FLOWS}


def extract_env(topic: str) -> str:
    """Extract the environment (the segment before the first dot)."""
    return _topic_segment(topic, 0)


def extract_system(topic: str) -> str:
    """Extract the system (the second segment); null if the topic has no dot."""
    return _topic_segment(topic, 1)


def extract_source(topic: str) -> str:
    """Extract the source (everything after the second dot); null if there is no second dot."""
    return _topic_segment(topic, 2)


def has_prefix(topic: str, prefix: str) -> str:
    """Check whether the topic starts with the literal ``prefix``. Supports predicate pushdown."""
    return f"startswith({topic}, {literal(prefix)})"


def has_source(topic: str, sources: Iterable[str]) -> str:
    """Check whether the topic's source is in ``sources``, regardless of system."""
    return f"({extract_source(topic)} IN ({literal_list(sources)}))"


def topic_for(system: str, source: str, prefix: str = PRODUCTION_PREFIX) -> str:
    """Build the topic name for a system and source."""
    return f"concat({literal(prefix)}, {system}, {literal('.' + source)})"


def device_topic_for(system: str, source: str, prefix: str = PRODUCTION_PREFIX) -> str:
    """Build the MQTT device topic name for a system and source."""
    mqtt_prefix, mqtt_suffix = (
        literal(part.replace(".", "/")) for part in (prefix, "." + source)
    )
    return f"concat({mqtt_prefix}, {system}, {mqtt_suffix})"


def to_device_topic(topic: str) -> str:
    """Convert a dot-separated log topic to an MQTT topic."""
    return f"replace({topic}, '.', '/')"


def from_device_topic(mqtt_topic: str) -> str:
    """Convert an MQTT topic to a dot-separated log topic."""
    return f"replace({mqtt_topic}, '/', '.')"


def archive_table(topic: str) -> str:
    """Return the topic's archive table name; null if the topic has no source."""
    return f"concat({extract_system(topic)}, '.public.', replace({extract_source(topic)}, '.', '__'))"


def rolling_median_topic(topic: str, suffix: str = MEDIAN_SUFFIX) -> str:
    """Return the rolling median output topic; null if the input is already a rolling median topic."""
    return f"if(endswith({topic}, {literal(suffix)}), null, concat({topic}, {literal(suffix)}))"


def _topic_segment(topic: str, index: int) -> str:
    return f"get(split({topic}, r'\\.', 3), {index})"

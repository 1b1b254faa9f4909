"""Reference implementation of the audit jobs that parses one event at a time with a DOM parser."""

from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from martwright.sources.catalog import DDL_EVENTS
from tests.support import read_rows


def _get_node_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_get_node_text, node.childNodes))


def _parse_event(event_xml):
    """Return (event type, schema, object, command), or the rejection reason for an invalid event."""
    if event_xml is None:
        return "no_xml"
    try:
        root = minidom.parseString(event_xml).documentElement
    except ExpatError:
        return "malformed"
    fields = {
        child.nodeName: _get_node_text(child)
        for child in reversed(root.childNodes)
        if not child.namespaceURI
    }
    if root.tagName != "EVENT_INSTANCE" or root.namespaceURI:
        return "wrong_root"
    if "EventType" not in fields:
        return "no_event_type"
    if "TSQLCommand" not in fields:
        return "no_command"
    names = (fields.get(tag) for tag in ("EventType", "SchemaName", "ObjectName"))
    return (*(name and name[:128] for name in names), fields["TSQLCommand"])


def parse_log_and_rejects(data_dir):
    """Return the expected log rows (unnumbered, sorted by time) and rejected rows."""
    log_rows, rejected_rows = [], []
    for *metadata, event_xml in {
        tuple(row.values()) for row in read_rows(data_dir, DDL_EVENTS)
    }:
        result = _parse_event(event_xml)
        if isinstance(result, str):
            rejected_rows.append((*metadata, result, event_xml))
        else:
            log_rows.append((*metadata, *result, event_xml))
    return sorted(log_rows, key=lambda row: (row[1], row[0])), rejected_rows


def group_events(log_rows, key_func):
    """Group (time, user, event type) tuples by ``key_func(time, user, event_type, schema, object_name)``."""
    groups = defaultdict(list)
    for _, time, user, *names, _, _ in log_rows:
        event_type, schema, object_name = (
            name and name.rstrip(" ").upper() for name in names
        )
        groups[key_func(time, user, event_type, schema, object_name)].append(
            (time, user, event_type)
        )
    return groups

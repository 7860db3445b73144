"""Arrow task that finds and flattens the records of XML members.

Records are the elements whose local name equals the schema's record tag,
ignoring case and namespace, at any depth and in document order.  For each
record it returns one value per schema leaf (first matching child at every
step, own leading text, stripped), the step that was missing when a path is
absent, and the occurrences of repeated groups.  A document that is not
well-formed yields no records at all.  Parsing streams: finished records are
detached from the tree, so memory stays bounded by one record.
"""

import functools
import io
import xml.etree.ElementTree as ET
import xml.parsers.expat

import pyarrow as pa

OUT_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("entry_index", pa.int32()),
    ("schema", pa.string()),
    ("kind", pa.string()),
    ("status", pa.string()),
    ("root_name", pa.string()),
    ("n_records", pa.int64()),
    ("n_exact", pa.int64()),
    ("record_index", pa.int64()),
    ("tag", pa.string()),
    ("accepted", pa.bool_()),
    ("values", pa.list_(pa.string())),
    ("absent", pa.list_(pa.string())),
    ("groups", pa.list_(pa.list_(pa.list_(pa.string())))),
])

_FLUSH_ROWS = 2048


def _local(tag):
    return tag.rpartition("}")[2]


def record_tags(data, record_tag):
    """Names of all records as the document writes them, prefix included, in document order; None if it is not well-formed.

    Prefixes that no namespace is bound to are errors.
    """
    found, wanted = [], (record_tag or "").lower()

    def start(name, _):
        # A name is 'local', 'uri, local' or 'uri, local, prefix'; a namespace can't hold a line break.
        parts = name.split("\n")
        local = parts[min(len(parts) - 1, 1)]
        if local.lower() == wanted:
            found.append(f"{parts[2]}:{local}" if len(parts) > 2 else local)

    parser = xml.parsers.expat.ParserCreate(namespace_separator="\n")
    parser.namespace_prefixes = True
    parser.StartElementHandler = start
    try:
        parser.Parse(data, True)
        return found
    except Exception:
        return None


def _child(element, step):
    for child in element:
        if _local(child.tag).lower() == step:
            return child
    return None


def _text(element):
    return (element.text or "").strip() if element is not None else ""


def _walk(record, steps):
    """(element, missing_step) at the end of a path of first-matching children."""
    element = record
    for step in steps:
        element = _child(element, step)
        if element is None:
            return None, step
    return element, None


def _group(record, steps, leaves):
    parent, _ = _walk(record, steps[:-1])
    if parent is None:
        return []
    last = steps[-1]
    out = []
    for child in parent:
        if _local(child.tag).lower() != last:
            continue
        if not leaves:
            out.append([_text(child)])
        else:
            out.append([_text(_walk(child, leaf)[0]) for leaf in leaves])
    return out


def _stream(data):
    """(event, element, parent) for start and end events; each element is detached from its parent
    right after its end event has been handled, so memory stays bounded by the open path."""
    stack = []
    pending = None
    for event, element in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        if pending is not None:
            pending[1].remove(pending[0])
            pending = None
        if event == "start":
            yield event, element, stack[-1] if stack else None
            stack.append(element)
        else:
            stack.pop()
            parent = stack[-1] if stack else None
            yield event, element, parent
            if parent is not None:
                pending = (element, parent)


def count_exact(data, record_tag):
    """Elements below the root named exactly record_tag (no namespace); the root's children when no tag."""
    count = 0
    root = None
    for event, element, parent in _stream(data):
        if root is None:
            root = element
            continue
        if record_tag is None:
            count += event == "end" and parent is root
        elif event == "start" and element.tag == record_tag:
            count += 1
    return count


def inspect(data, record_tag):
    """(root_local, records ignoring case and namespace, root included); raises when not well-formed."""
    tag_lc = record_tag.lower() if record_tag else None
    root = None
    n = 0
    for event, element, parent in _stream(data):
        if event != "start":
            continue
        if root is None:
            root = _local(element.tag)
        if tag_lc is not None and _local(element.tag).lower() == tag_lc:
            n += 1
    return root, n


def records(data, record_tag, steps, group_specs):
    """Yield ("root", name), then ("record", index in document order of start, values, absent, groups) per record."""
    tag_lc = record_tag.lower()
    stack = []
    open_records = 0
    next_index = 0
    root_local = None
    for event, element in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        if event == "start":
            local = _local(element.tag)
            if root_local is None:
                root_local = local
                yield ("root", root_local)
            index = None
            if local.lower() == tag_lc:
                index = next_index
                next_index += 1
                open_records += 1
            stack.append((element, index))
            continue
        element, index = stack.pop()
        if index is not None:
            open_records -= 1
            values, absent = [], []
            for path in steps:
                found, missing = _walk(element, path)
                values.append(_text(found))
                absent.append(missing)
            groups = [_group(element, g_steps, g_leaves) for g_steps, g_leaves in group_specs]
            yield ("record", index, values, absent, groups)
        if open_records == 0 and stack:
            stack[-1][0].remove(element)


def parse_batches(batches, mode):
    """mode 'count': one file row per member with n_exact; mode 'records': file rows and record rows."""
    cols = {f.name: [] for f in OUT_SCHEMA}

    def add_row(**row):
        for name in cols:
            cols[name].append(row.get(name))

    for batch in batches:
        data_col = batch.column("content")
        meta = batch.drop_columns(["content"]).to_pylist()
        for i, m in enumerate(meta):
            data = data_col[i].as_py() or b""
            path, entry = m["path"], m.get("entry_index")
            add = functools.partial(add_row, schema=m.get("schema"))
            tag = m.get("record_tag")
            if mode == "count":
                try:
                    n = count_exact(data, tag)
                    add(path=path, entry_index=entry, kind="file", n_exact=n)
                except Exception:
                    add(path=path, entry_index=entry, kind="file", status="parse error", n_exact=-1)
                continue
            if m.get("schema") is None and "schema" in m:
                add(path=path, entry_index=entry, kind="file", status="no schema")
                continue
            steps = m.get("steps") or []
            status = "bad schema" if tag is None or not steps else None
            if mode == "status":
                try:
                    root_local, n = inspect(data, tag)
                except Exception:
                    add(path=path, entry_index=entry, kind="file", status=status or "parse error")
                    continue
                if status is None and root_local.lower() != (m.get("root") or "").lower():
                    status = "root mismatch"
                add(path=path, entry_index=entry, kind="file", status=status, root_name=root_local, n_records=n)
                continue
            written = record_tags(data, tag)
            if written is None:
                add(path=path, entry_index=entry, kind="file", status=status or "parse error")
                continue
            if tag is None:
                root_local = ET.iterparse(io.BytesIO(data), events=("start",)).__next__()[1].tag
                add(path=path, entry_index=entry, kind="file", status=status, root_name=_local(root_local))
                continue
            group_specs = list(zip(m.get("group_steps") or [], m.get("group_leaves") or []))
            expected = (m.get("root") or "").lower()
            n = 0
            root_local = None
            accepted = None
            for item in records(data, tag, steps, group_specs):
                if item[0] == "root":
                    root_local = item[1]
                    if status is None and root_local.lower() != expected:
                        status = "root mismatch"
                    accepted = status is None
                    continue
                _, index, values, absent, groups = item
                n += 1
                add(path=path, entry_index=entry, kind="record", record_index=index, tag=written[index],
                    accepted=accepted, values=values, absent=absent, groups=groups)
                if len(cols["path"]) >= _FLUSH_ROWS:
                    yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)
                    cols = {f.name: [] for f in OUT_SCHEMA}
            add(path=path, entry_index=entry, kind="file", status=status, root_name=root_local, n_records=n)
        if len(cols["path"]) >= _FLUSH_ROWS:
            yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)
            cols = {f.name: [] for f in OUT_SCHEMA}
    if cols["path"]:
        yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)

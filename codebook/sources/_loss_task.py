"""Arrow task that finds the content of XML records which flattening leaves out.

Flattening takes the leading text of one element per column.  All other text,
and every attribute, is lost.  Records are read one at a time.
"""

import io
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow as pa

from codebook.sources._xml_task import _local, _walk

OUT_SCHEMA = pa.schema([("path", pa.string()), ("entry_index", pa.int32()), ("kind", pa.string()), ("name", pa.string()), ("pieces", pa.int64())])


def outermost_records(data, record_tag):
    """Every element with the record tag (case and namespace aside) that lies in no other one, once it is complete."""
    wanted, open_records, stack = record_tag.lower(), 0, []
    for event, element in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        is_record = _local(element.tag).lower() == wanted
        if event == "start":
            open_records += is_record
            stack.append(element)
            continue
        stack.pop()
        open_records -= is_record
        if open_records == 0:
            if is_record:
                yield element
            if stack:
                stack[-1].remove(element)


def lost_pieces(record, record_tag, columns):
    """Counts (kind, name) of lost pieces in a record and below; ``columns`` maps names to paths."""
    wanted, lost, taken, places = record_tag.lower(), Counter(), set(), [(record, ())]
    for element, path in places:
        if _local(element.tag).lower() == wanted:
            path = ()
            taken.update(id(_walk(element, steps)[0]) for steps in columns.values())
        name = "-".join(path)
        places += [(child, (*path, _local(child.tag).lower())) for child in element]
        lost.update(("attribute", f"{name}@{_local(key).lower()}") for key, value in element.attrib.items() if value.strip())
        kind = "known" if name in columns else "unknown"
        lost[kind, name] += sum(bool((child.tail or "").strip()) for child in element)
        if (element.text or "").strip():
            lost[kind, name, id(element)] += 1
    # Only now it is known which elements a column takes, as one record may lie in another.
    for key in [k for k in lost if len(k) == 3]:
        count = lost.pop(key)
        if key[2] not in taken:
            lost[key[:2]] += count
    return +lost


def count_losses(batches):
    for batch in batches:
        rows = []
        for path, entry, data, tag, columns, steps in zip(*(batch.column(c) for c in ("path", "entry_index", "content", "record_tag", "columns", "steps"))):
            total, tag, columns = Counter(), tag.as_py(), dict(zip(columns.as_py(), steps.as_py()))
            for record in outermost_records(data.as_py(), tag):
                total.update(lost_pieces(record, tag, columns))
            rows += [(path.as_py(), entry.as_py(), *key, n) for key, n in total.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), OUT_SCHEMA.types)], schema=OUT_SCHEMA)

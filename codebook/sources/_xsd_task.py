"""Arrow task that reads XSD text into a flat schema description.

A schema gives: the root element, the record tag (first element with
maxOccurs='unbounded'), the leaf columns below the record in breadth-first
order, and the repeated groups below the record.
"""

import xml.etree.ElementTree as ET

import pyarrow as pa

XS = "{http://www.w3.org/2001/XMLSchema}"
ELEMENT = f"{XS}element"
# What may stand between an element and the elements of its content.
WRAPPERS = {XS + tag for tag in ("complexType", "complexContent", "extension", "sequence", "choice", "all")}

LEAF = pa.struct([
    ("position", pa.int32()),
    ("column", pa.string()),
    ("steps", pa.list_(pa.string())),
    ("xsd_type", pa.string()),
])
GROUP = pa.struct([
    ("name", pa.string()),
    ("steps", pa.list_(pa.string())),
    ("leaves", pa.list_(pa.list_(pa.string()))),
])
SPEC_SCHEMA = pa.schema([
    ("file_name", pa.string()),
    ("root", pa.string()),
    ("record_tag", pa.string()),
    ("leaves", pa.list_(LEAF)),
    ("groups", pa.list_(GROUP)),
])


def _declared(node):
    """Elements declared directly inside a node: its type and model groups are looked through, other elements are not."""
    for part in node:
        if part.tag == ELEMENT and part.get("name"):
            yield part
        elif part.tag in WRAPPERS:
            yield from _declared(part)


def _levels(record):
    """(steps, element, is_leaf) of everything declared below a record, one level after the other."""
    level = [((), record)]
    while level:
        below = [((*steps, e.get("name").lower()), e) for steps, parent in level for e in _declared(parent)]
        yield from ((steps, e, next(_declared(e), None) is None) for steps, e in below)
        level = below


def describe(text):
    """(root, record_tag, leaves, groups) of one XSD; record_tag is None when there is none."""
    elements = list(ET.fromstring(text.encode("utf-8") if isinstance(text, str) else text).iter(ELEMENT))
    root = elements[0].get("name") if elements else None
    record = next((e for e in elements if e.get("maxOccurs") == "unbounded"), None)
    if record is None:
        return root, None, [], []
    declared = list(_levels(record))
    columns = [(steps, e.get("type") or "xs:string") for steps, e, is_leaf in declared if is_leaf]
    leaves = [{"position": i, "column": "-".join(steps), "steps": list(steps), "xsd_type": xsd_type}
              for i, (steps, xsd_type) in enumerate(columns)]
    groups = [{"name": "-".join(group), "steps": list(group),
               "leaves": [list(steps[len(group):]) for steps, _ in columns if steps[:len(group)] == group and steps != group]}
              for group, e, _ in declared if e.get("maxOccurs") == "unbounded"]
    return root, record.get("name"), leaves, groups


def describe_batches(batches):
    for batch in batches:
        cols = {f.name: [] for f in SPEC_SCHEMA}
        for file_name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
            try:
                root, tag, leaves, groups = describe(content)
            except Exception:
                root, tag, leaves, groups = None, None, [], []
            cols["file_name"].append(file_name)
            cols["root"].append(root)
            cols["record_tag"].append(tag)
            cols["leaves"].append(leaves)
            cols["groups"].append(groups)
        yield pa.RecordBatch.from_pydict(cols, schema=SPEC_SCHEMA)

"""Arrow task that counts records of XML and DBF members the way the audit manifest does.

XML: elements below the root named exactly as the schema's record tag (case
and namespace matter); the root's child elements when the schema has no
record tag; -1 when there is no schema or the document is not well-formed.
DBF: records flagged live up to 0x1A; -1 when the header cannot be read.
Input columns other than content and the spec are carried through.
"""

import pyarrow as pa

from codebook.sources import _dbf_task, _xml_task

SPEC = ("content", "has_schema", "record_tag")


def _count(ext, data, has_schema, tag):
    if ext == "dbf":
        header = _dbf_task.read_header(data)
        if header is None:
            return -1
        _, header_len, record_len, _, _ = header
        return _dbf_task.live_count(data, header_len, record_len)
    if not has_schema:
        return -1
    try:
        return _xml_task.count_exact(data, tag)
    except Exception:
        return -1


def count_batches(batches):
    for batch in batches:
        keep = [n for n in batch.schema.names if n not in SPEC]
        exts = batch.column("ext").to_pylist()
        has = batch.column("has_schema").to_pylist()
        tags = batch.column("record_tag").to_pylist()
        data = batch.column("content")
        counts = [_count(exts[i], data[i].as_py() or b"", has[i], tags[i]) for i in range(batch.num_rows)]
        arrays = [batch.column(n) for n in keep] + [pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["records_read"])


CHECK_SPEC = ("content", "schema", "root", "record_tag", "steps")


def _check(ext, data, schema, root, tag, steps):
    """(check, records) of one member: the first failing check (None when it converts) and its records."""
    if ext == "dbf":
        header = _dbf_task.read_header(data)
        if header is None:
            return "parse error", None
        return None, _dbf_task.loaded_count(data, *header[:4])
    if schema is None:
        return "no schema", None
    if tag is None or not steps:
        return "bad schema", None
    try:
        root_local, n = _xml_task.inspect(data, tag)
    except Exception:
        return "parse error", None
    if root_local.lower() != (root or "").lower():
        return "root mismatch", None
    return None, n


def check_batches(batches):
    """Conversion checks of XML and DBF members in one pass; other input columns are carried through."""
    for batch in batches:
        keep = [n for n in batch.schema.names if n not in CHECK_SPEC]
        cols = {n: batch.column(n).to_pylist() for n in ("ext", "schema", "root", "record_tag", "steps", "survivor")}
        data = batch.column("content")
        checks, records = [], []
        for i in range(batch.num_rows):
            if not cols["survivor"][i]:
                checks.append(None)
                records.append(None)
                continue
            c, r = _check(cols["ext"][i], data[i].as_py() or b"", cols["schema"][i], cols["root"][i],
                          cols["record_tag"][i], cols["steps"][i])
            checks.append(c)
            records.append(r)
        arrays = [batch.column(n) for n in keep] + [pa.array(checks, pa.string()), pa.array(records, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["check", "records"])

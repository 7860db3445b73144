"""Arrow task that lists and expands ZIP archives held in binary cells.

Self-contained (standard library and pyarrow only) so that it can be shipped
to executors by value.
"""

import hashlib
import io
import re
import zipfile

import pyarrow as pa

ENTRY_FIELDS = [
    ("opened", pa.bool_()),
    ("entry_index", pa.int32()),
    ("member_name", pa.string()),
    ("is_dir", pa.bool_()),
    ("modified", pa.string()),
    ("size", pa.int64()),
    ("readable", pa.bool_()),
    ("sha256", pa.string()),
    ("survivor", pa.bool_()),
    ("content", pa.binary()),
]

_FLUSH_ROWS = 512
_FLUSH_BYTES = 32 << 20


def _ext(name):
    base = name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[-1].lower() if "." in base else None


def _read_member(zf, info, cap):
    """(size, hex digest, bytes) of one member; bytes are None beyond ``cap``, all None when it can't be decompressed.

    Members are read in chunks, so size and digest are right however large they are.
    """
    digest, size, kept = hashlib.sha256(), 0, []
    try:
        with zf.open(info) as fh:
            while chunk := fh.read(1 << 20):
                digest.update(chunk)
                size += len(chunk)
                if size <= cap:
                    kept.append(chunk)
                else:
                    kept.clear()
    except Exception:
        return None, None, None
    return size, digest.hexdigest(), b"".join(kept) if size <= cap else None


def _table(name, patterns):
    """The table an entry converts to by its file name, or None; ``patterns`` has a Java pattern per extension."""
    match = patterns[_ext(name)].match(name.rsplit("/", 1)[-1]) if _ext(name) in patterns else None
    return match.group(1).lower() if match else None


def explode(batches, content_exts, cap, table_patterns):
    """One row per central-directory entry of every input archive that opens as a ZIP.

    Input columns other than ``content`` are copied to every entry row.  An
    archive that does not open gives one row with ``opened`` false and no entry.
    Entries are read DBF first and from the last to the first, so the first one
    that can be read supplies its table.
    """
    patterns = {ext: re.compile(p.replace(r"\z", r"\Z"), re.ASCII) for ext, p in table_patterns.items()}
    schema = None
    cols = None
    held = 0
    for batch in batches:
        passthrough = [n for n in batch.schema.names if n != "content"]
        if schema is None:
            schema = pa.schema([batch.schema.field(n) for n in passthrough] + [pa.field(n, t) for n, t in ENTRY_FIELDS])
            cols = {f.name: [] for f in schema}
        meta = batch.select(passthrough).to_pylist()
        contents = batch.column("content")
        for i, row in enumerate(meta):
            data = contents[i].as_py() or b""
            try:
                zf = zipfile.ZipFile(io.BytesIO(data))
                infos = zf.infolist()
            except Exception:
                for n in passthrough:
                    cols[n].append(row[n])
                for n, _ in ENTRY_FIELDS:
                    cols[n].append(False if n == "opened" else None)
                continue
            supplied = set()
            for index, info in sorted(enumerate(infos), key=lambda x: (_ext(x[1].filename) != "dbf", -x[0])):
                name = info.filename
                is_dir = name.endswith("/")
                wanted = not is_dir and (content_exts is None or _ext(name) in content_exts)
                size, digest, body = _read_member(zf, info, cap if wanted else -1)
                y, mo, d, h, mi, s = info.date_time
                for n in passthrough:
                    cols[n].append(row[n])
                cols["opened"].append(True)
                cols["entry_index"].append(index)
                cols["member_name"].append(name)
                cols["is_dir"].append(is_dir)
                cols["modified"].append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
                cols["size"].append(size)
                cols["readable"].append(size is not None)
                cols["sha256"].append(digest)
                table = _table(name, patterns) if size is not None and not is_dir else None
                cols["survivor"].append(table is not None and table not in supplied)
                supplied.add(table)
                cols["content"].append(body)
                held += len(body or b"")
                if len(cols["opened"]) >= _FLUSH_ROWS or held >= _FLUSH_BYTES:
                    yield pa.RecordBatch.from_pydict(cols, schema=schema)
                    cols = {f.name: [] for f in schema}
                    held = 0
    if cols and cols["opened"]:
        yield pa.RecordBatch.from_pydict(cols, schema=schema)

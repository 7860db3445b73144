"""Arrow task that decodes dBase III tables held in binary cells.

The header gives the record count, header and record lengths, the code page
(byte 29) and 32-byte field descriptors ending at 0x0D.  Records are fixed
width; the first byte is the deletion flag and 0x1A ends the data.  Text is
decoded with the header's code page and undecodable bytes become U+FFFD.
"""

import struct

import pyarrow as pa

FIELD = pa.struct([("name", pa.string()), ("type", pa.string()), ("length", pa.int32()), ("decimals", pa.int32())])
OUT_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("entry_index", pa.int32()),
    ("kind", pa.string()),
    ("status", pa.string()),
    ("code_page", pa.int32()),
    ("fields", pa.list_(FIELD)),
    ("live_count", pa.int64()),
    ("complete", pa.bool_()),
    ("record_index", pa.int64()),
    ("values", pa.list_(pa.string())),
    ("value_fields", pa.list_(FIELD)),
    ("value_positions", pa.list_(pa.int32())),
    ("position", pa.int32()),
    ("field", pa.string()),
    ("type", pa.string()),
    ("length", pa.int32()),
    ("decimals", pa.int32()),
    ("value", pa.string()),
])

# Code page byte of the header -> Python codec; anything else is read as cp1251.
CODE_PAGES = {0xC9: "cp1251", 0x26: "cp866"}

_FLUSH_ROWS = 8192


def read_header(data):
    """(fields, header_length, record_length, record_count, code_page_byte), or None when cut off."""
    if len(data) < 32:
        return None
    count = struct.unpack_from("<I", data, 4)[0]
    header_len, record_len = struct.unpack_from("<HH", data, 8)
    fields = []
    pos = 32
    while True:
        if pos >= len(data):
            return None
        if data[pos] in (0x0D, 0x0A):
            break
        if pos + 32 > len(data):
            return None
        raw = data[pos:pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii", "replace")
        fields.append({"name": name, "type": chr(raw[11]), "length": raw[16], "decimals": raw[17]})
        pos += 32
    return fields, header_len, record_len, count, data[29]


def live_count(data, header_len, record_len):
    """Records whose flag is a space, from the end of the header up to 0x1A or the end of the data."""
    if record_len <= 0:
        return 0
    flags = data[header_len::record_len]
    end = flags.find(b"\x1a")
    if end >= 0:
        flags = flags[:end]
    return flags.count(b" ")


def loaded_count(data, fields, header_len, record_len, count):
    """Records that ``iter_records`` yields: up to the header's count, 0x1A or the last whole record, deleted ones aside."""
    record_len = record_len if record_len > 0 else 1 + sum(f["length"] for f in fields)
    whole = min(count, max(0, len(data) - header_len) // record_len)
    flags = data[header_len:header_len + whole * record_len:record_len]
    end = flags.find(b"\x1a")
    flags = flags if end < 0 else flags[:end]
    return len(flags) - flags.count(b"*")


def iter_records(data, fields, header_len, record_len, count, codec, keep):
    """Yield (live_index, values) of live records; values in the order of `keep` field positions."""
    widths = [f["length"] for f in fields]
    offsets = []
    at = 1
    for w in widths:
        offsets.append(at)
        at += w
    step = record_len if record_len > 0 else at
    live = 0
    for i in range(count):
        start = header_len + i * step
        if start >= len(data):
            break
        flag = data[start]
        if flag == 0x1A:
            break
        if start + step > len(data):
            break
        if flag == 0x2A:
            continue
        values = []
        for p in keep:
            f = fields[p]
            raw = data[start + offsets[p]:start + offsets[p] + widths[p]]
            if f["type"] == "M":
                values.append(None)
                continue
            raw = raw.rstrip(b" \x00") if f["type"] == "C" else raw.strip(b" ")
            values.append(raw.decode(codec, "replace") if raw else None)
        yield live, values
        live += 1


def complete(data, header_len, record_len, count):
    """False when the header promises records that the data does not hold (and no 0x1A ends it earlier)."""
    if record_len <= 0:
        return count == 0
    for i in range(count):
        start = header_len + i * record_len
        if start < len(data) and data[start] == 0x1A:
            return True
        if start + record_len > len(data):
            return False
    return True


def decode_batches(batches, mode, only_fields):
    """mode 'header': file rows; 'wide': plus one row per live record; 'long': plus one row per value.

    only_fields (upper-case names) restricts and orders the values of 'wide' rows
    (absent fields give null) and filters the rows of 'long'.
    """
    cols = {f.name: [] for f in OUT_SCHEMA}

    def add(**row):
        for name in cols:
            cols[name].append(row.get(name))

    for batch in batches:
        data_col = batch.column("content")
        paths = batch.column("path").to_pylist()
        entries = batch.column("entry_index").to_pylist() if "entry_index" in batch.schema.names else [None] * len(paths)
        for i, path in enumerate(paths):
            data = data_col[i].as_py() or b""
            entry = entries[i]
            header = read_header(data)
            if header is None:
                add(path=path, entry_index=entry, kind="file", status="parse error", live_count=-1,
                    code_page=data[29] if len(data) > 29 else None)
                continue
            fields, header_len, record_len, count, cp = header
            codec = CODE_PAGES.get(cp, "cp1251")
            whole = complete(data, header_len, record_len, count)
            add(path=path, entry_index=entry, kind="file", status=None if whole else "parse error",
                code_page=cp, fields=fields, live_count=live_count(data, header_len, record_len), complete=whole)
            if mode == "header":
                continue
            names = [f["name"].upper() for f in fields]
            if mode == "wide":
                if only_fields:
                    keep = [names.index(n) if n in names else None for n in only_fields]
                else:
                    keep = list(range(len(fields)))
                present = [p for p in keep if p is not None]
                meta = [fields[p] if p is not None else None for p in keep] if only_fields else None
                for index, values in iter_records(data, fields, header_len, record_len, count, codec, present):
                    it = iter(values)
                    row_values = [next(it) if p is not None else None for p in keep]
                    add(path=path, entry_index=entry, kind="record", record_index=index, values=row_values,
                        value_fields=meta, value_positions=keep if only_fields else None)
                    if len(cols["path"]) >= _FLUSH_ROWS:
                        yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)
                        cols = {f.name: [] for f in OUT_SCHEMA}
            else:
                keep = [p for p, n in enumerate(names) if not only_fields or n in only_fields]
                for index, values in iter_records(data, fields, header_len, record_len, count, codec, keep):
                    for p, v in zip(keep, values):
                        f = fields[p]
                        add(path=path, entry_index=entry, kind="value", record_index=index, position=p,
                            field=f["name"], type=f["type"], length=f["length"], decimals=f["decimals"], value=v)
                    if len(cols["path"]) >= _FLUSH_ROWS:
                        yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)
                        cols = {f.name: [] for f in OUT_SCHEMA}
        if len(cols["path"]) >= _FLUSH_ROWS:
            yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)
            cols = {f.name: [] for f in OUT_SCHEMA}
    if cols["path"]:
        yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)

"""Arrow task that packs the entries of each bundle into one deflated ZIP archive."""

import io
import zipfile

import pyarrow as pa

OUT_SCHEMA = pa.schema([("path", pa.string()), ("bundle_name", pa.string()), ("archive", pa.binary())])


def pack(table):
    """One group = one package: rows (path, bundle_name, entry, ord, data) -> one archive row, entries in ``ord`` order."""
    entries = table.column("entry").to_pylist()
    ords = table.column("ord").to_pylist()
    data = table.column("data")
    items = [(ords[i], entries[i], i) for i in range(table.num_rows)]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for _, entry, i in sorted(items, key=lambda x: (x[0], x[1])):
            zf.writestr(entry, data[i].as_py() or b"")
    path = table.column("path")[0].as_py()
    name = table.column("bundle_name")[0].as_py()
    return pa.table({"path": [path], "bundle_name": [name], "archive": [buf.getvalue()]}, schema=OUT_SCHEMA)

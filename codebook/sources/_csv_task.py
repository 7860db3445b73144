"""Arrow task that parses CSV files held in binary cells into header-named rows."""

import csv
import io

import pyarrow as pa

OUT_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("row_index", pa.int64()),
    ("values", pa.map_(pa.string(), pa.string())),
])


def parse_batches(batches, with_header=False):
    """One row per data row; ``with_header`` adds one with row_index -1 per file, which maps every name to ''."""
    csv.field_size_limit(2**31 - 1)
    cols = {"path": [], "row_index": [], "values": []}
    for batch in batches:
        data_col = batch.column("content")
        for i, path in enumerate(batch.column("path").to_pylist()):
            text = (data_col[i].as_py() or b"").decode("utf-8-sig", "replace")
            reader = csv.reader(io.StringIO(text, newline=""))
            header = None
            index = 0
            for row in reader:
                if header is None:
                    header = row
                    if with_header:
                        cols["path"].append(path)
                        cols["row_index"].append(-1)
                        cols["values"].append([(name, "") for name in dict.fromkeys(header)])
                    continue
                if not row:
                    if len(header) != 1:
                        continue
                    row = [""]
                cols["path"].append(path)
                cols["row_index"].append(index)
                cols["values"].append(list(zip(header, row)))
                index += 1
                if len(cols["path"]) >= 4096:
                    yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)
                    cols = {"path": [], "row_index": [], "values": []}
    if cols["path"]:
        yield pa.RecordBatch.from_pydict(cols, schema=OUT_SCHEMA)

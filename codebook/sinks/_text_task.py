"""Arrow task that joins the lines of each file into one text."""

import pyarrow as pa

OUT_SCHEMA = pa.schema([("path", pa.string()), ("entry_index", pa.int32()), ("document", pa.string())])

_FLUSH_CHARS = 16 << 20


def join_lines(batches):
    """Lines (path, entry_index, line_no, line), each file's next to one another -> one row per file, lines in line_no order."""
    done, held, key, lines = {f.name: [] for f in OUT_SCHEMA}, 0, None, []

    def close():
        text = "\n".join(line for _, line in sorted(lines, key=lambda x: x[0]))
        for name, value in zip(OUT_SCHEMA.names, (*key, text)):
            done[name].append(value)
        return len(text)

    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("path", "entry_index", "line_no", "line")]
        for path, entry, number, line in zip(*columns):
            if key != (path, entry):
                if key is not None:
                    held += close()
                key, lines = (path, entry), []
            lines.append((number, line))
            if held >= _FLUSH_CHARS:
                yield pa.RecordBatch.from_pydict(done, schema=OUT_SCHEMA)
                done, held = {f.name: [] for f in OUT_SCHEMA}, 0
    if key is not None:
        close()
        yield pa.RecordBatch.from_pydict(done, schema=OUT_SCHEMA)

import random

from codebook.operators.references import code_table_references


def plain_references(rows, share):
    def code(value):
        return (value.lstrip("0") or "0") if value and value.isascii() and value.isdigit() else value or None

    columns, records = {}, {}
    for table, record, column, value in rows:
        columns.setdefault((table, column), []).append(code(value))
        records.setdefault(table, set()).add(record)
    filled = {c: [v for v in values if v is not None] for c, values in columns.items()}
    keys = {c for c, v in filled.items() if len(v) == len(set(v)) == len(records[c[0]])}
    return sorted((*c, *key, len(set(v)), len(set(v) & set(filled[key]))) for c, v in filled.items() for key in keys
                  if c != key and v and len(set(v) & set(filled[key])) >= max(1, share * len(set(v))))


def test_references_of_random_tables(spark):
    draw = random.Random(1)
    rows = []
    for table in "abcd":
        size = draw.randint(5, 12)
        codes = draw.sample(range(15), size)
        for i in range(size):
            rows += [(table, i, "id", draw.choice(["", "0", "00"]) + str(codes[i])), (table, i, "ref", draw.choice([None, "", *map(str, range(6))])),
                     (table, i, "name", f"name {draw.randint(0, 4)}"), (table, i, "empty", "")]
    long_rows = spark.createDataFrame(rows, "table string, record_index long, column string, value string")
    for share in (0.9, 0.5):
        got = sorted(tuple(r) for r in code_table_references(long_rows, share).collect())
        assert got == plain_references(rows, share) and got
    assert code_table_references(long_rows.limit(0)).count() == 0

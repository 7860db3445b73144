"""XML members: record discovery, flattening and audit counts, decoded in Arrow tasks."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from codebook.session import ship_task_modules
from codebook.sources import _xml_task
from codebook.sources.files import spread

PARSED_DDL = ("path string, entry_index int, schema string, kind string, status string, root_name string, n_records long, "
              "n_exact long, record_index long, tag string, accepted boolean, values array<string>, "
              "absent array<string>, groups array<array<array<string>>>")

_SPEC_COLUMNS = ["schema", "root", "record_tag", "steps", "group_steps", "group_leaves"]


def parse_xml(members: DataFrame, mode: str = "records", spread_first: bool = True) -> DataFrame:
    """Decode XML members joined to their schema spec.

    ``members`` needs path, entry_index, content and the spec columns of
    ``schema_specs`` (root, record_tag, steps, group_steps, group_leaves).
    Returns one ``kind='file'`` row per member (status null when accepted,
    else 'bad schema', 'parse error' or 'root mismatch'; n_records found
    ignoring case and namespace) and, in mode 'records', one ``kind='record'``
    row per record with its values, absent steps and repeated groups.
    Mode 'status' returns only file rows (no values), and 'no schema' when
    ``schema`` is null.  Mode 'count' returns only file rows with
    ``n_exact``, the audit count that matches the record tag exactly.
    """
    ship_task_modules()
    cols = ["path", "entry_index", "content"] + _SPEC_COLUMNS
    task = functools.partial(_xml_task.parse_batches, mode=mode)
    selected = members.select(*cols)
    if spread_first:
        selected = spread(selected, "path", "entry_index")
    return selected.mapInArrow(task, PARSED_DDL)

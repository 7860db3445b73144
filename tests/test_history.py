"""Histories, sources and reconciliation of code tables, against plain versions on made-up rows."""

import datetime
import random

from codebook.operators import audit, tariffs
from tests.test_tariffs import COLUMNS, row


def plain_history(deliveries, held):
    """Runs of successive deliveries per table and record, walking through the deliveries one by one."""
    out = []
    for table in {d[0] for d in deliveries}:
        order = sorted((d for d in deliveries if d[0] == table), key=lambda d: ("20" + d[3][2:] + d[3][:2], int(d[4]), d[5], d[1]))
        for record in {r for d in order for r in held[d[1]]}:
            run = []
            for d in [*order, None]:
                if d is not None and record in held[d[1]]:
                    run.append(d)
                elif run:
                    out.append((table, record, run[0][1], run[-1][1], len(run), run[-1] == order[-1]))
                    run = []
    return sorted(out)


def test_target_is_compared_with_what_packages_supply(spark):
    target = [row("a", "0125", "1"), row("a", "0125", "1"), row("b", "0125", "1"), row("c", "0125", "01"), row("d", "0225", "1")]
    target[2] = (*target[2][:3], "", *target[2][4:])  # an empty age group is none
    batch = [row("a", "0125", "1"), row("b", "0125", "1"), row("e", "0125", "1", "2.00"), row("f", "0325", "7")]
    supplied = spark.createDataFrame([(*k, "/in/x.zip", datetime.datetime(2025, 1, 1)) for k in (("0125", "1"), ("0225", "1"), ("0325", "7"))],
                                     "nsi_ot_per string, nsi_number string, path string, modification_time timestamp")
    held, delivered = (spark.createDataFrame(rows, COLUMNS) for rows in (target, batch))
    got = {(r.nsi_ot_per, r.nsi_number, r.code_lpu): (r.target_copies, r.package_copies) for r in tariffs.reconcile(held, delivered, supplied).collect()}
    assert got == {("0125", "1", "a"): (2, 1), ("0125", "1", "e"): (0, 1), ("0225", "1", "d"): (1, 0), ("0325", "7", "f"): (0, 1)}
    sources = {(r.nsi_ot_per, r.nsi_number): r.path for r in tariffs.key_sources(held, supplied).collect()}
    assert sources == {("0125", "1"): "/in/x.zip", ("0125", "01"): None, ("0225", "1"): "/in/x.zip", ("0325", "7"): "/in/x.zip"}

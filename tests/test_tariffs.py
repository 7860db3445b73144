"""Load-key replacement and the hierarchy walk on small made-up tables."""

import datetime
import decimal

from codebook.operators import tariffs, xml_tables

COLUMNS = ("code_lpu string, vid_mp int, usl_ok int, vozr string, profil int, code_usl string, tarif decimal(10,2), "
           "tarif_d decimal(10,2), ot_per_y string, ot_per_m string, ot_per_n string, nsi_ot_per string, "
           "nsi_number string, loaded_at timestamp")
T = datetime.datetime(2025, 1, 1)


def row(code, per, num, tarif="1.00"):
    return (code, 1, 1, None, 5, "1.1", decimal.Decimal(tarif), None, per[2:], per[:2], num, per, num, T)


def test_replace_by_load_key_is_idempotent(spark):
    target = spark.createDataFrame([row("a", "0125", "01"), row("a", "0125", "01"), row("b", "0125", "1"),
                                    row("c", "0225", "1")], COLUMNS)
    batch = spark.createDataFrame([row("z", "0125", "1", "9.00"), row("z", "0125", "1", "9.00")], COLUMNS)
    once = tariffs.replace_by_load_key(target, batch)
    twice = tariffs.replace_by_load_key(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    keys = sorted((r.nsi_ot_per, r.nsi_number, r.code_lpu) for r in once.collect())
    assert keys == [("0125", "01", "a"), ("0125", "01", "a"), ("0125", "1", "z"), ("0125", "1", "z"), ("0225", "1", "c")]
    empty = spark.createDataFrame([], COLUMNS)
    assert sorted(tariffs.replace_by_load_key(target, empty).collect()) == sorted(target.collect())


def test_hierarchy_walk(spark):
    entries = spark.createDataFrame([
        ("f", 0, "1", ""), ("f", 1, "2", "1"), ("f", 2, "3", "2"), ("f", 3, "4", "9"), ("f", 4, "5", "4"),
        ("f", 5, "6", "7"), ("f", 6, "7", "6"), ("f", 7, "8", "6"), ("f", 8, "1", "3"),
    ], "path string, record_index long, id string, parent string")
    got = {r.record_index: (r.root_id, r.depth, r.orphan, r.in_cycle)
           for r in xml_tables.code_hierarchy_paths(entries).collect()}
    assert got == {0: ("1", 0, False, False), 1: ("1", 1, False, False), 2: ("1", 2, False, False),
                   3: (None, None, True, False), 4: (None, None, True, False), 5: (None, None, False, True),
                   6: (None, None, False, True), 7: (None, None, False, True), 8: ("1", 3, False, False)}
    orphans = [(r.record_index, r.parent) for r in xml_tables.orphan_parent_codes(entries).collect()]
    assert orphans == [(3, "9")]

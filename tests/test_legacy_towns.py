"""Towns found by the list of towns against a search of every town in every address."""

import csv
import os
import re

import pytest

from aerisk.functions.text import STRICT_ADDRESS
from aerisk.operators.patients import recover_legacy_towns
from aerisk.plans import features


def line(patient, address):
    return ",".join([patient, *[""] * 15, address])


def test_the_longest_listed_town_counts(spark):
    towns = spark.createDataFrame([(t, "MA") for t in ("Ashford", "Mount Ashford", "Marlow-by-the-Lake", "Hingham", "HINGHAM", "St. Avelin")] + [("Nashua", "NH")], "city string, state string")
    addresses = ["7 Oak Mount Ashford MA 01234 US", "1 Elm marlow-by-the-lake MA 01234 US", "9 Elm Fall Hingham MA 02043 US", "Hingham MA 02043 US", " Hingham MA 02043 US",
                 "1 A Nashua MA 01234 US", "2 B St. Avelin MA 01234", "3 C St. Avelin MA 01234 US", "5 Oak Ashford MA 01234 US", ""]
    lines = spark.createDataFrame([(line(str(i), a),) for i, a in enumerate(addresses)] + [(None,), ("x,y",)], "value string")
    got = {r.patient_id: (r.old_city, r.city, r.location_id) for r in recover_legacy_towns(lines, towns).collect()}
    assert got == {"0": ("Ashford", "Mount Ashford", "mount_ashford_ma"), "1": (None, "Marlow-by-the-Lake", "marlow_by_the_lake_ma"),
                   "2": (None, "HINGHAM", "hingham_ma"), "7": (None, "St. Avelin", "st_avelin_ma")}
    assert recover_legacy_towns(lines, towns.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_a_plain_search(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    towns = sorted(r.city for r in spark.read.parquet(f"{root}/towns.parquet").collect())
    want = []
    for r in spark.read.parquet(f"{root}/patient_lines.parquet").collect():
        fields = next(csv.reader([r.value]), []) + [""] * 17
        if m := re.fullmatch(r"(.*) MA [0-9]{5} US", fields[16], re.S):
            ends = [t for t in towns if re.search(f".+ {re.escape(t)}$", m[1], re.I | re.S)]
            old = re.search(STRICT_ADDRESS, fields[16])
            old = old[1] if old and old[1] in towns else None
            if ends and (town := max(ends, key=len)) != old:
                want.append((fields[0], old, town))
    got = [(r.patient_id, r.old_city, r.city) for r in features.recover_legacy_towns(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) != []

"""Certificate folders staged again replace their own rows and no others."""

from __future__ import annotations

import csv
import os

import pytest

from deedlink.plans.delivered import restage_certificate_folders, staged_certificate_table

HEADER = ["ADDRESS", "LOCAL_AUTHORITY", "POSTCODE"]


def deliver(folder: str, datasets: dict[str, list[list[str]]]) -> str:
    for name, rows in datasets.items():
        os.makedirs(os.path.join(folder, name))
        with open(os.path.join(folder, name, "certificates.csv"), "w", newline="") as fh:
            csv.writer(fh).writerows(rows)
    return folder


def test_folders_replace_only_themselves(spark, scratch):
    codes = spark.createDataFrame([("L1", "Camden", "London"), ("K1", "Dover", "Shires")], "Code string, Description string, region string")
    table = staged_certificate_table(f"{scratch}/staged")

    def staged() -> list[tuple]:
        return sorted((r.dataset, r.ADDRESS) for r in table.read(spark).collect())

    assert staged() == []
    first = deliver(f"{scratch}/first", {
        "domestic-2025": [HEADER, ["1 Road", "L1", "A"], ["1 Road", "L1", "A"], ["2 Road", "K1", "A"]],
        "domestic-2026": [HEADER, ["3 Road", "L1", "A"]], "display-2026": [HEADER, ["4 Road", "L1", "A"]]})
    restage_certificate_folders(spark, first, codes, table)
    before = [("display-2026", "4 Road"), ("domestic-2025", "1 Road"), ("domestic-2025", "1 Road"), ("domestic-2026", "3 Road")]
    assert staged() == before
    restage_certificate_folders(spark, first, codes, table)
    assert staged() == before

    wrong = deliver(f"{scratch}/wrong", {"domestic-2026": [["ADDRESS"], ["5 Road"]], "domestic-2025": [HEADER]})
    with pytest.raises(ValueError, match="LOCAL_AUTHORITY"):
        restage_certificate_folders(spark, wrong, codes, table)
    assert staged() == before

    second = deliver(f"{scratch}/second", {"domestic-2026": [HEADER, ["6 Road", "L1", "B"]], "display-2026": [HEADER]})
    restage_certificate_folders(spark, second, codes, table)
    assert staged() == before[1:3] + [("domestic-2026", "6 Road")]

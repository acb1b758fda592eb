"""Landed CSV files and versioned datasets: exact round trips."""

from __future__ import annotations

import os
import tempfile

from goalline.operators.clean import parse_results
from goalline.sources.results_csv import read_results_csv, scan_results

# Made-up rows for the test, including an impossible day, a two-digit year and a padded score.
ROWS = [
    ("AAA1", "05/08/2023", "Alpha FC", "Beta United", "2", "1"),
    ("AAA1", "31/02/2023", "Gamma Town", "Delta City", " 3", "NA"),
    ("AAA1", "5/8/23", "Beta United", "Alpha FC", "", "0"),
]


def test_landed_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="goalline-landing-")
    folder = os.path.join(root, "landing", "results", "2324")
    os.makedirs(folder)
    with open(os.path.join(folder, "AAA1.csv"), "w") as fh:
        fh.write("Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,Referee\n")
        for r in ROWS:
            fh.write(",".join(r) + ",Ref\n")
    raw = read_results_csv(spark, os.path.join(folder, "AAA1.csv"))
    scanned = scan_results(raw).orderBy("line_no").collect()
    assert [r["line_no"] for r in scanned] == [1, 2, 3]
    assert {r["season"] for r in scanned} == {"2324"} and {r["league"] for r in scanned} == {"AAA1"}
    assert [(r["Date"], r["FTHG"]) for r in scanned] == [(r[1], r[4] or None) for r in ROWS]
    typed = parse_results(scan_results(raw)).orderBy("line_no").collect()
    assert [str(r["date"]) if r["date"] else None for r in typed] == ["2023-08-05", None, None]
    assert [r["home_goals"] for r in typed] == [2, 3, None]

"""Jobs over landed files, one data set per file, against plain versions. All lines are made up for the test."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from quarry.plans import files

LANDED = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder of landing lines: lines by (feed, file)."""

    def write(lines):
        folder = str(tmp_path_factory.mktemp("landed"))
        rows = [(feed, name, i, line, LANDED) for (feed, name), text in lines.items() for i, line in enumerate(text, start=1)]
        frame = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string, landed_at timestamp")
        frame.write.parquet(f"{folder}/landing_lines.parquet")
        return folder

    return write


def plain_factors(cells, rank=2, iterations=10):
    u, v = ({x: np.ones(rank) for x in sorted({k[side] for k in cells})} for side in (0, 1))
    trace = []
    for _ in range(iterations):
        for own, other, side in ((u, v, 0), (v, u, 1)):
            for x, f in own.items():
                rated = [(other[k[1 - side]], stars) for k, stars in cells.items() if k[side] == x]
                for s in range(rank):
                    below = sum(q[s] ** 2 for q, _ in rated)
                    if below:
                        f[s] = sum(q[s] * (stars - f @ q + f[s] * q[s]) for q, stars in rated) / below
        trace.append(math.sqrt(np.mean([(stars - u[r] @ v[c]) ** 2 for (r, c), stars in cells.items()])))
    return u, v, trace


def test_rating_files_are_completed_one_by_one(spark, landed, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS", 4)
    draw = random.Random(2)
    cells = {name: {(draw.randint(1, 9), draw.randint(1, 6)): draw.randint(1, 5) for _ in range(25)} for name in ("a.txt", "b.txt")}
    lines = {("ratings", name): [f"{r},{c},{v}" for (r, c), v in x.items()] + ["junk"] for name, x in cells.items()}
    folder = landed(lines | {("ratings", "one.txt"): ["3,4,5"]})
    got = {tuple(r)[:3]: r.predicted for r in files.complete_rating_files(spark, folder, out=str(tmp_path / "rmse")).collect()}
    want = {}
    for name, found in cells.items():
        u, v, trace = plain_factors(found)
        want |= {(name, r, c): u[r] @ v[c] for r in u for c in v if (r, c) not in found}
        written = [r.value for r in spark.read.text(str(tmp_path / "rmse" / f"file_name={name}")).collect()]
        assert written == [f"{x:.4f}" for x in trace]
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 2e-6 for k in want)

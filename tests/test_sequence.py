"""Chunked prefix scans against plain running totals, including many small chunks."""

import random

import pytest
from pyspark.sql import functions as F

from clinicforge.functions import sequence
from clinicforge.plans import intake
from tests.conftest import data_root
from tests.helpers import duck
from tests import sequential_models as model


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prefix_scan_matches_running_totals(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(-5, 9), rng.choice([None, rng.randint(0, 50)]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, v long, m long")
    out = sequence.prefix_scan(df, ["k"], [F.col("o")], F.floor(F.col("o") / 7),
                               sums={"s": F.col("v")}, maxes={"x": F.col("m")})
    got = {r["o"]: (r["s"], r["x"]) for r in out.collect()}
    running = {}
    for k, o, v, m in rows:
        s, x = running.get(k, (0, None))
        s += v
        x = m if x is None else (x if m is None else max(x, m))
        running[k] = (s, x)
        assert got[o] == (s, x)


def test_registration_numbers_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "REQUEST_CHUNK", 16)
    root = data_root("sf0.01")
    con = duck(root)

    def rows(sql):
        cur = con.execute(sql)
        cols = [c[0] for c in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()]

    want = model.register_patients(rows("SELECT * FROM requests"), rows("SELECT * FROM patients"),
                                   rows("SELECT * FROM users"))
    got = {r["request_id"]: (r["accepted"], r["reason"], r["anketa_number"])
           for r in intake.register_patients(spark, root).collect()}
    assert got == want
    ids = [r["id"] for r in intake.register_patients(spark, root).where("accepted").orderBy("request_id").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_even_chunks_number_rows_of_any_order(spark):
    rows = spark.createDataFrame([("x" if i % 3 else f"k{i}", i) for i in range(500)], "name string, i long")
    order = [F.col("name"), F.desc("i")]
    cut = sequence.even_chunks(rows.repartition(7), order)
    got = [(r.name, r.i) for r in sequence.row_positions(cut, [], order, F.col("cut")).orderBy("position").collect()]
    assert got == sorted(((r.name, r.i) for r in rows.collect()), key=lambda r: (r[0], -r[1]))

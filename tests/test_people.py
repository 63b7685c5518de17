"""Persons under several customer ids, on made-up customers."""

import datetime as dt
import random

from ledgerflow.plans import people

COLUMNS = ["customer_id", "dob", "risk_score", "gender", "province", "income_band", "segment", "kyc_status"]


def made_up_customers(rng, n):
    for i in range(n):
        born = dt.date(1940, 1, 1) + dt.timedelta(days=rng.randrange(23000))
        yield [f"C{i:05}", str(born), str(rng.randint(1, 9)), rng.choice("FM"), f"province {rng.randint(1, 9)}",
               rng.choice(["LOW", "MIDDLE", "HIGH"]), rng.choice(["MASS", "SME", "YOUTH"]), "VERIFIED"]


def test_planted_copies_are_found(spark):
    rng = random.Random(5)
    rows = list(made_up_customers(rng, 3000))
    planted = set()
    for i in range(60):
        copy = [f"D{i:05}", *rows[i][1:]]
        copy[rng.randint(2, 7)] = "changed"
        rows.append(copy)
        planted.add((copy[0], rows[i][0]))
    rows += [rows[0], [None, *rows[0][1:]], ["N1", None, *rows[5][2:]], ["N2", None, *rows[5][2:]]]
    customers = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in COLUMNS))
    found = people.same_person_ids(customers, most_by_chance=0.005).collect()
    pairs = {(r.customer_id, r.person_id) for r in found if r.customer_id != r.person_id}
    assert len(pairs & planted) >= 0.95 * len(planted)
    assert len(pairs & planted) >= 0.9 * len(pairs)
    assert not {"N1", "N2", None} & {r.customer_id for r in found}
    assert all(r.ids >= 2 and r.by_chance <= 0.005 for r in found)


def test_common_values_prove_nothing(spark):
    rows = [[f"C{i}", "1990-01-01", "5", "F", "a", "LOW", "MASS", "VERIFIED"] for i in range(200)]
    schema = ", ".join(f"{name} string" for name in COLUMNS)
    assert people.same_person_ids(spark.createDataFrame(rows, schema)).count() == 0
    assert people.same_person_ids(spark.createDataFrame([], schema)).count() == 0

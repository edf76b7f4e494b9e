"""Small hand-built inputs for the golden cases.

The offer ids (B1, D1, D2, I1, ZZ) and customer ids (c01 ...) are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from offerlens.sources.schemas import CUSTOMER_PROFILE_SCHEMA, OFFER_CATALOG_SCHEMA, OFFER_EVENTS_SCHEMA

CATALOG_ROWS = [
    ("B1", "bogo", 10, 10, 2.0, ["email", "mobile", "social"]),
    ("D1", "discount", 8, 3, 3.0, ["web", "email"]),
    ("D2", "discount", 5, 3, 3.0, ["web", "email", "social"]),
    ("I1", "informational", 0, 0, 1.0, ["email", "mobile"]),
]
REWARDS = {r[0]: r[3] for r in CATALOG_ROWS}

# Per customer, its events: R/V/C offer@hour, T amount@hour.
CASES = {
    "c01": "R B1@0; V B1@6; T 15@12; C B1@12; T 5@100",
    "c02": "R B1@0; V B1@0; T 10@0; C B1@0",
    "c03": "R I1@0; V I1@24; T 2@24",
    "c04": "R I1@0; V I1@25; T 2@25",
    "c05": "R B1@0; T 12@6; C B1@6; V B1@12",
    "c06": "R B1@0; V B1@1; T 6@2; T 6@3; C B1@3",
    "c07": "R I1@0; V I1@2; T 4@3; V I1@4; T 9@5",
    "c08": "R B1@0; R I1@0; V B1@1; V I1@1; T 20@5; C B1@5; T 7@6",
    "c09": "R D1@0; R D2@0; V D1@1; V D2@1; T 9@2; C D1@2; C D2@2",
    "c10": "R D1@0; R D1@10; V D1@12; T 8@20; C D1@20; C D1@20",
    "c11": "R D1@0; T 3@5; T 3@5",
    "c12": "R B1@0; V B1@1",
    "c13": "T 5@1",
    "c14": "R D1@0; V D1@1; C D1@2; T 30@3",
    "c15": "R ZZ@0; V ZZ@1; T 5@2",
    "c16": "R D1@0; V D1@1; T 4@2; T 9@2; T 11@2; C D1@2",
    "c17": "R I1@0; R I1@0; V I1@1; T 6@2",
    "c18": "R I1@0; V I1@1; T 0@2",
    "c19": "V I1@5; R I1@10; V I1@30; T 3@35",
}

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def event_rows(cases=CASES):
    rows = []
    for cid, text in cases.items():
        for item in text.split(";"):
            kind, rest = item.split()
            what, hour = rest.split("@")
            hour = int(hour)
            logged = START + dt.timedelta(hours=hour, minutes=1)
            if kind == "R":
                rows.append((cid, "offer received", hour, json.dumps({"offer id": what}), logged))
            elif kind == "V":
                rows.append((cid, "offer viewed", hour, json.dumps({"offer id": what}), logged))
            elif kind == "C":
                rows.append((cid, "offer completed", hour,
                             json.dumps({"offer_id": what, "reward": REWARDS.get(what, 0)}), logged))
            else:
                rows.append((cid, "transaction", hour, json.dumps({"amount": float(what)}), logged))
    return rows


def catalog_df(spark):
    return spark.createDataFrame(CATALOG_ROWS, OFFER_CATALOG_SCHEMA)


def events_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else event_rows(), OFFER_EVENTS_SCHEMA)


def profile_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_PROFILE_SCHEMA)

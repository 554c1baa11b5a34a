"""Small in-memory tables for edge-case tests, under the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from runlens.schema import TABLES

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def uid(prefix: int, n: int) -> str:
    return f"{prefix:08x}-0000-4000-8000-{n:012x}"


def tables(spark, **rows):
    """Every declared table as a DataFrame; tables not given are empty.

    Rows are dicts; missing columns are NULL.
    """
    out = {}
    for name, table in TABLES.items():
        data = [tuple(r.get(c) for c in table.columns) for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, table.schema)
    return out


def model(i, name=None, category="Deep Learning", problem_type="NLP", created_at=T0, **kw):
    return {"model_id": uid(2, i), "model_name": name or f"M{i}", "description": "d", "problem_type": problem_type,
            "license_type": "MIT", "is_public": True, "created_at": created_at, "category": category, **kw}


def version(m, v, algorithm="algo", **kw):
    return {"model_id": uid(2, m), "version_no": v, "algorithm": algorithm, "status": "Staging",
            "created_at": T0, "description": "d", **kw}


def run(i, m, v, status="Completed", user=None, start=T0, end=None, **kw):
    return {"run_id": uid(4, i), "status": status, "created_at": start, "start_time": start,
            "end_time": end, "user_id": None if user is None else uid(1, user), "model_id": uid(2, m),
            "version_no": v, **kw}


def snap(r, s, f1, acc=0.5, loss=0.1, prec=0.5, rec=0.5, at=T0):
    return {"run_id": uid(4, r), "snapshot_id": s, "recall": d(rec), "accuracy": d(acc), "recorded_at": at,
            "validation_loss": d(loss), "precision_score": d(prec), "f1_score": d(f1)}


def user(i, first="F", middle=None, last="L", role="Data Scientist", email=None):
    return {"user_id": uid(1, i), "password_hash": "x", "role": role, "created_at": T0,
            "email": email or f"u{i}@example.com", "first_name": first, "middle_name": middle, "last_name": last}


def deployment(i, m, v, status="Staging", at=T0, compared_with=None, retired_at=None, env="Staging",
               server='{"provider": "p"}'):
    return {"deployment_id": uid(6, i), "deployed_at": at, "status": status, "retired_at": retired_at,
            "server_info": server, "environment": env, "model_id": uid(2, m), "version_number": v,
            "compared_with": None if compared_with is None else uid(6, compared_with)}


def param(r, name, value, data_type="float"):
    return {"run_id": uid(4, r), "parameter_name": name, "data_type": data_type, "value": value}
